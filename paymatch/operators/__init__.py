"""DataFrame -> DataFrame operators: cleaning, matching, ledger versions, checks."""
