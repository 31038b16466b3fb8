"""How runs ended, found by reading their polls in order."""

from runlens.sources.tables import read_table

TERMINAL = ("SUCCESS", "FAILED", "CANCELLING", "CANCELLED")


def outcomes(spark, data_dir):
    """``(state, observed_at)`` of the first terminal poll of each run that has one."""
    polls = read_table(spark, data_dir, "run_polls").select("observed_at", "poll_id", "job_run_id", "state").collect()
    found = {}
    for poll in sorted(polls, key=lambda p: (p["observed_at"], p["poll_id"])):
        if poll["state"] in TERMINAL:
            found.setdefault(poll["job_run_id"], (poll["state"], poll["observed_at"]))
    return found
