"""Tests for the helpers shared by the corpus operators."""

import os
import pickle
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from siltbed.llm import frames
from siltbed.llm.batches import NON_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts, pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, alphanumeric, ascii_lower, blank_separated
from tests.support import create_df


def test_unpack_row_replaces_columns_with_same_name(spark):
    packed_df = frames.pack_row(
        create_df("`a.b` INT, SCORE INT, row INT", [(1, 2, 3)]), key=F.lit(4)
    )
    result_df = frames.unpack_row(packed_df, extra=F.lit(5), score=F.col("key"))
    assert result_df.first().asDict() == {"a.b": 1, "score": 4, "row": 3, "extra": 5}


@pytest.mark.parametrize(
    ("separators", "split"),
    [(WHITE_SPACE, blank_separated), (NON_ALPHANUMERIC, alphanumeric)],
)
def test_tokens_do_not_cross_text_boundaries(separators, split):
    texts = [
        ascii_lower(text)
        for text in ["ends", "starts", *EDGE_CASE_TEXTS, "after the long one", ""]
    ]
    actual = []
    for chunk in pieces(pa.array(texts)):
        tokens = TokenizedTexts.of(chunk, separators)
        actual += pa.LargeListArray.from_arrays(tokens.bounds, tokens.values).tolist()
    assert actual == [split(text) for text in texts]


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; words = pickle.load(sys.stdin.buffer)"
    script += "; print(*words.of(pyarrow.array(['a b']), b' ').counts)"
    pickled = cloudpickle.dumps(TokenizedTexts, pickle.HIGHEST_PROTOCOL)
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled, cwd=tmp_path, env=clean_env
        )
        == b"2\n"
    )
