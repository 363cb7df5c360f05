"""Command-line interface with one subcommand per job, plus ``query`` to run any named query."""
