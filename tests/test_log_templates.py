"""Merging rounds of log templates against a plain version on made-up lines."""

import random
from collections import defaultdict

from runlens.plans.log_templates import WILDCARD, _merge_round


def candidates(template):
    tokens = template.split(" ")
    return {" ".join([*tokens[:i], WILDCARD, *tokens[i + 1 :]]) for i in range(1, len(tokens)) if tokens[i] != WILDCARD}


def test_a_round_merges_templates_that_differ_in_one_place(spark):
    draw = random.Random(3)
    made = {" ".join(["run", *draw.choices(["a", "b", "c", WILDCARD], k=draw.randint(0, 4))]): draw.randint(1, 10**6) for _ in range(120)}
    rows = [(t, n, t) for t, n in made.items()]
    got = {r["template"]: r["lines"] for r in _merge_round(spark.createDataFrame(rows, "template string, lines long, example string")).collect()}
    covered, members = defaultdict(int), defaultdict(int)
    for template, n in made.items():
        for c in candidates(template):
            covered[c] += n
            members[c] += 1
    expected = defaultdict(int)
    for template, n in made.items():
        shared = [c for c in candidates(template) if members[c] > 1]
        expected[max(shared, key=covered.get) if shared else template] += n
    assert got == expected
