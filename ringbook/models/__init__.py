"""Statistical models of call completion, patient dropout and the treatment effect of calls."""
