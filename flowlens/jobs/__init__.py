"""Jobs that read from and write to storage: the four training stages and the analysis reports."""
