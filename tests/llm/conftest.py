import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("n", "s", "ra", "lle", "éb", "st")]


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty texts, repeated rows, shared passages, a long text, and columns with taken names."""
    shared = prose(1, 60)
    texts = {
        1: shared,
        2: f"{prose(2, 40)}\n{shared}\t{prose(3, 40)}",
        3: None,
        4: "",
        5: " \t\n ",
        6: prose(4, 25),
        7: prose(4, 25),
        8: f"{prose(4, 25)} more",
        9: " ".join([prose(5, 10)] * 8),
        10: "one",
        11: prose(6, 20_000),
        12: f"{shared[:200]} {prose(7, 30)} {shared[100:]}",
        13: "kan " * 50,
        -3: prose(2, 40),
    }
    rows = [(i, t, None if i % 2 else "aa", "s", 1, 2.0, [3], "k", 1) for i, t in texts.items()]
    kind = (
        "doc_id long, text string, lang string, source string, n_chars long, "
        "found double, earliest array<int>, first_windows string, kept_id int"
    )
    return spark.createDataFrame([*rows, rows[5]], kind)
