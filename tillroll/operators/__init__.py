"""DataFrame operators: facts, day metrics, summaries, rankings, reconciliation and plan views."""
