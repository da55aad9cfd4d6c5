"""Small made-up documents with odd rows for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, node long, part string, shard string"
WORDS = "the of river stone light under garden winter letter paper music early seven green window market".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(n))


def documents() -> list[tuple]:
    """Texts, near copies, exact copies, nulls, blanks and one long text; some column names clash with internal ones."""
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", "ONE two", "é x", "a" * 5000, sentence(rng, 9000)]
    for n in (12, 30, 80, 300):
        base = sentence(rng, n).split()
        texts += [" ".join(base)] * 3
        for changes in (1, 2, 3, n // 10):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(n)] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, 2, "p", "q") for i, t in enumerate(texts)]
