"""Conversation repair against trying all edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from runlens.llm.conversation_repair import cheapest_edits
from runlens.llm.queries import repaired_conversations

WELL_FORMED = re.compile("(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, conversation string, at string, edit string"


def best_of_all_edits(roles, faults):
    """Tries every edit of each turn and up to two inserted turns in each gap."""
    gaps = [("", "", 0), ("I", "u", 3), ("I", "a", 3), ("II", "ua", 6), ("II", "au", 6)]
    edits = []
    for role, fault in zip(roles, faults, strict=True):
        cut = 3 * (fault == "t")
        stay = [("K", role, cut), ("R", "u", 3 + cut), ("R", "a", 3 + cut)]
        edits.append([("D", "", 4), *([] if fault in "bd" else stay)])
    found = []
    for chosen in itertools.product(*edits):
        for added in itertools.product(gaps, repeat=len(roles) + 1):
            steps = [s for pair in zip(added, chosen) for s in pair] + [added[-1]]
            if WELL_FORMED.fullmatch("".join(s[1] for s in steps)):
                found.append((sum(s[2] for s in steps), "".join(s[0] for s in steps)))
    return min(found)


@pytest.mark.parametrize("seed", range(60))
def test_edits_are_the_cheapest_of_all(seed):
    draw = random.Random(seed)
    size = draw.choice([1, 2, 3, 3])
    roles, faults = "".join(draw.choices("uuaas?", k=size)), "".join(draw.choices("---tbd", k=size))
    cost, edits = cheapest_edits(roles, faults)
    assert (cost, "".join(edits)[::2]) == best_of_all_edits(roles, faults)


def test_long_conversation():
    cost, edits = cheapest_edits("s" + "ua" * 30_000 + "u", "-" * 60_002)
    assert (cost, "".join(edits)[::2]) == (3, "K" * 60_002 + "I")


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_digest(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!\n"),
        (2, 3, "user", "Is it"), (2, 3, "user", "Is it"), (2, 7, "assistant", "Yes."),
        (3, None, None, None), (3, None, "user", " \t"),
        (4, 1, "assistant", "Alone."),
        (None, 1, "user", "No id?"), (None, 2, "assistant", "None."),
    ]
    rows = [(*t, "x", "y", "z") for t in turns]
    got = {r["conv_id"]: tuple(r)[1:] for r in repaired_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!\n")),
        2: (3, 0, 1, 1, 1, 7, "KDK", digest("user:Is it", "assistant:Yes.")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest()),
        4: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Alone.")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No id?", "assistant:None.")),
    }


def test_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], TURNS)).collect() == []
