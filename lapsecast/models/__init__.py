"""Tree-based survival models for censored data, trained and scored as Spark jobs."""
