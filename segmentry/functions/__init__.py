"""Row-level column expressions. None of them triggers a Spark job."""
