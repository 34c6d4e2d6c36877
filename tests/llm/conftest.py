import os

import pytest


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Texts made up for the tests: empty, null, repeated and very long ones, with clashing extra columns."""
    long_text = " ".join(f"word{i % 977} of,{i}" for i in range(30_000))
    texts = [None, "", " \n\t", "One", "Two words", "a b c d e f a b c d e f", long_text, long_text, "É école\nÉ école\n## x", "ſ K İ"]
    rows = [(i, t, "en", None, 7, "old") for i, t in enumerate(texts)] + [(3, "One", None, "s", 7, "old"), (None, "no id here", None, None, 0, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, Score string")


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
