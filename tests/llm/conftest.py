import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

#: Texts made up for the tests: nulls, empties, copies, near copies, junk and shared passages.
STORY = " ".join(f"word{i} then{i % 7}" for i in range(60)) + "."
PASSAGE = " ".join(f"Shared{i} line of a known passage." for i in range(12))
TEXTS = [
    (1, STORY), (2, STORY), (3, STORY.upper()), (4, STORY.replace("word30 ", "changed ")), (5, None), (6, ""), (7, " \t\n"),
    (8, "one"), (9, "One"), (10, f"A first start here. {PASSAGE} The end of ten."), (11, f"Quite another text\n{PASSAGE} goes on differently."),
    (12, "spam spam spam spam\n" * 30), (13, "Licensed under CC BY. All rights reserved, GNU General Public License ÄÖ"),
    (14, "é" * 3000 + "<|endoftext|> 日本語の文。\x00\r\n|#"), (15, "Licensed under the Apache License, Version 2.0."), (15, "Licensed under the Apache License, Version 2.0."),
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def docs(spark):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, "x", None) for i, t in TEXTS], "doc_id long, text string, row long, key string, _words string").repartition(3)


@pytest.fixture(scope="session")
def none(docs):
    return docs.filter("false")
