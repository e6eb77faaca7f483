import os

import pytest

from nightledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def documents(spark):
    """A maker of small document tables with columns whose names clash with the operators' own."""

    def make(texts, sources=None):
        sources = sources or ["web"] * len(texts)
        rows = [(i, t, "en", s, None if t is None else len(t), "x", 7) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, size int").coalesce(2)

    return make


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
