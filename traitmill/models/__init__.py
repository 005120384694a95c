"""Models. Each `fit_*` function returns a model whose `transform` adds prediction columns."""
