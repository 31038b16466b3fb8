"""Small corpora that the tests make up."""

import random

ODD_TEXTS = [None, "", " \t\n", "one", "One two", "a b \x1c c", "é" * 3000, "x " * 4000, "¿qué?\n\n\n" * 30]


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """(doc_id, text, lang, source): random words, copies, near copies, shared passages, odd texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 5))) for _ in range(400)]
    text = lambda k: draw.choices(words, k=k)
    shared, out = text(70), []
    for i in range(n):
        own = text(draw.randint(1, 300))
        if i % 5 == 1:
            own[len(own) // 2 : len(own) // 2] = shared[draw.randint(0, 15) :]
        if i % 7 == 3:
            own = list(out[draw.randrange(len(out))][1].split())
        if i % 7 == 5:
            own = list(out[draw.randrange(len(out))][1].split()) or ["a"]
            own[draw.randrange(len(own))] = "changed"
        out.append((1000 - 7 * i, (" " if i % 2 else "\n").join(own), "xx", f"host{i % 3}"))
    return out + [(2000 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)]


SCHEMA = "doc_id long, text string, lang string, source string"
