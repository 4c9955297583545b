"""Domain-agnostic DataFrame operators that give exact results even when keys are heavily skewed."""
