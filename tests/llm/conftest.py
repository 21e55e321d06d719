import random

import pytest

NAMES = "doc_id long, text string, lang string, source string, n_chars long, key string, hash long, n_lines int, label string, held_out boolean"


def invented_texts():
    """Made-up texts with copies, shared lines and passages, repeated phrases, and odd cases."""
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "tu", "É", "ß", "Re", "9"]) for _ in range(rnd.randint(1, 4)))
    prose = lambda n: " ".join(word() + rnd.choice(["", "", "", ".", ",", "\n", "\t"]) for _ in range(n))
    base, passage = prose(150), prose(60)
    line = "This long line stands in many of the documents here."
    texts = [prose(rnd.randint(1, 220)) for _ in range(40)]
    texts += [base, base, base + " more", " ".join(base.split()[4:]), base.upper()]
    texts += [prose(40) + " " + passage + " " + prose(30) for _ in range(6)]
    texts += [prose(30) + "\n  " + (line.upper() if i % 2 else line) + " \n" + prose(10) for i in range(8)]
    texts += ["again and again " * 40, "### $$$ | " * 30, "la\n\n la \nla", "one", "two words", "a b c d e", "a b c d f", " \n\t ", "", None, None]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def texts():
    return invented_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", 1, 2, "y", i % 7 == 2) for i, t in texts], NAMES)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], NAMES)
