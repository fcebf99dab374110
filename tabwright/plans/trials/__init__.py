"""Trial logs: analysis of metric histories from past training runs."""
