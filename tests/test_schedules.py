"""Cron schedules and the list of executions to submit again.  Crons and runs are made up."""

import datetime as dt

import pytest

from runlens.functions.cron import schedule_times
from runlens.plans.resubmission import task_resubmission_list
from runlens.sources.tables import read_table
from tests.plain_status import outcomes

START, END = dt.datetime(2025, 2, 27, 10, 7), dt.datetime(2025, 4, 2)
LIMITS = [(0, 59), (0, 23), (1, 31), (1, 12), (0, 7)]


def numbers(field, least, greatest):
    """The values of a valid field; None if it is invalid."""
    out = set()
    for part in field.split(","):
        body, _, step = part.partition("/")
        first, _, last = body.partition("-")
        try:
            low = least if body == "*" else int(first)
            high = greatest if body == "*" or (step and not last) else int(last or first)
            values = range(low, high + 1, int(step or 1))
        except ValueError:
            return None
        if not least <= low <= high <= greatest:
            return None
        out |= set(values)
    return out


def times(cron):
    """Looks at every minute."""
    fields = (cron or "").split()
    sets = [numbers(f, *limits) for f, limits in zip(fields, LIMITS, strict=False)]
    if len(fields) != 5 or None in sets:
        return []
    minute, hour, day, month, weekday = sets
    out, now = [], START
    while now < END:
        days = [now.day in day, bool({now.isoweekday() % 7, now.isoweekday()} & weekday)]
        fits = any(days) if "*" not in (fields[2], fields[4]) else all(days)
        if now.minute in minute and now.hour in hour and now.month in month and fits:
            out.append(now)
        now += dt.timedelta(minutes=1)
    return out


CRONS = [
    "0 0 * * *", "*/15 */6 * * *", "5,10-14/2 3 * * *", "7 10 27 2 *", "0 12 1,15 * 1", "0 12 * * 0", "0 12 * * 7", "0 12 * * 5-7",
    "0 0 31 * *", "30/10 1 * 3 1-5", "59 23 */10 * *", "  0   4 * * 1 ",
    "60 * * * *", "* 24 * * *", "0 0 0 * *", "0 0 * 13 *", "0 0 * * 8", "5-2 0 * * *", "*/0 0 * * *", "a 0 * * *", "0 0 * *",
    "0 0 * * * *", "", None, "1,,2 0 * * *", "-1 0 * * *", "99999999999 0 * * *",
]


def test_schedule_times_equal_a_look_at_every_minute(spark):
    crons = spark.createDataFrame(list(enumerate(CRONS)), "id int, cron string")
    found = schedule_times(crons, "cron", str(START), str(END)).collect()
    for number, cron in enumerate(CRONS):
        assert sorted(r["schedule_time"] for r in found if r["id"] == number) == times(cron), cron


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resubmission_list(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ended = outcomes(spark, data_dir)
    runs = {}
    for r in {r["job_run_id"]: r for r in read_table(spark, data_dir, "job_runs").collect()}.values():
        runs.setdefault((r["workflow_id"], r["task_seq"], r["schedule_time"]), []).append(ended.get(r["job_run_id"], (None,))[0])
    expected = set()
    tasks = read_table(spark, data_dir, "workflow_tasks").collect()
    for t in tasks:
        for time in (x for x in times(t["cron"]) if dt.datetime(2025, 3, 1) <= x):
            own = runs.get((t["workflow_id"], t["task_seq"], time), [])
            if "SUCCESS" not in own:
                expected.add((t["workflow_id"], t["task_seq"], time, t["task_name"], t["application_id"], len(own), own.count(None)))
    got = [tuple(r) for r in task_resubmission_list(spark, data_dir, end=str(END)).collect()]
    assert len(got) == len(expected) and set(got) == expected
