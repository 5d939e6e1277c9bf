from datetime import date

import pytest

from lapsecast.cli import main

HEADER = "ACCOUNT_ID,RISK_SCORE,SURV_PROB_30D,SURV_PROB_60D,SURV_PROB_90D"
VALID_ROW = "a,7,1,1,0"

# Synthetic CSV rows mapped to expected violation counts. Each case fails only the listed checks.
VIOLATION_CASES = {
    (VALID_ROW, "b,0,0.5,0.5,0.5"): {},
    (): {"row_count": 2, "missing_ids": 2},
    (VALID_ROW, VALID_ROW): {"repeated_ids": 1, "missing_ids": 1},
    (VALID_ROW, "B,0,1,1,1", ",0,1,1,1", ",0,1,1,1"): {
        "row_count": 2,
        "unknown_ids": 3,
        "missing_ids": 1,
    },
    ("a,NaN,NaN,1,1", "b,0,1,,high"): {"missing_scores": 2},
    (VALID_ROW, "b,-0.1,1.1,1,-0.1"): {
        "risk_range": 1,
        "prob_30_range": 1,
        "prob_90_range": 1,
    },
    (VALID_ROW, "b,0,1,2,1"): {"prob_60_range": 1, "order_30_60": 1},
    (VALID_ROW, "b,0,1,0.5,0.5000000000000001"): {"order_60_90": 1},
}


@pytest.fixture
def write(tmp_path):
    def write_lines(filename, *lines) -> str:
        (tmp_path / filename).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / filename)

    return write_lines


@pytest.mark.parametrize(
    ("lines", "status", "message"),
    [
        ((HEADER, VALID_ROW), 0, "passed all checks"),
        ((HEADER, "a,-1,1,1,1"), 1, "risk_range: 1 violations"),
        (("ID,RISK", "a,1"), 1, "has the header ID,RISK"),
    ],
)
def test_validate_command_exit_code_reflects_check_results(
    spark, write, capsys, lines, status, message
):
    assert (
        main(
            [
                "validate",
                "--scores",
                write("scores.csv", *lines),
                "--accounts",
                write("test.csv", "ACCOUNT_ID", "a"),
            ]
        )
        == status
    )
    assert message in "".join(capsys.readouterr())
