import tempfile

import pytest

from churnwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, extra={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-test-"))
    return session


def made_up_text(seed: int, words: int, letters: str = "aeinorst") -> str:
    """Invented words, the same for the same seed."""
    import random

    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def text():
    return made_up_text


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts with nulls, empty and very long ones, repeats, and characters of all kinds."""
    long = made_up_text(1, 60_000)
    return [None, "", " ", "\n\n", "a", "É é ß", "one two", "one two", long, long + " end", "x" * 300_000, "!!! ###",
            "Same line here\nSame line here\nSame line here", "中文文字 text", "tab\tnew\nline\r\nend"]
