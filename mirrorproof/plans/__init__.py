"""Query plan building blocks that keep tasks small when keys are skewed."""
