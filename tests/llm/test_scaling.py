"""Query plan and serialisation checks for running the corpus operators on a cluster."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tests.compare import collect_executed_plans
from tests.llm.corpus import DOCS_SCHEMA, replace_random_words, random_text
from tillstar.llm.chat import TAGGED_TEMPLATE
from tillstar.llm.exact_duplicates import drop_copies
from tillstar.llm.fuzzy_lines import remove_repeated_lines
from tillstar.llm.mixing import mix_sources, cyclic_weights
from tillstar.llm.pieces import load_model


@pytest.mark.parametrize(
    "operator",
    [
        drop_copies,
        remove_repeated_lines,
        lambda docs: mix_sources(docs, cyclic_weights([1]), source_column="text"),
    ],
    ids=["exact", "lines", "mixing"],
)
def test_native_operators_avoid_python_execution_and_cross_joins(
    spark, tmp_path, operator
):
    rows = [
        (doc_id, replace_random_words(random_text(200, seed=0), doc_id % 2, doc_id))
        for doc_id in range(6)
    ]
    spark.createDataFrame(rows, DOCS_SCHEMA).write.parquet(str(tmp_path / "docs"))
    plans = collect_executed_plans(
        spark, lambda: operator(spark.read.parquet(str(tmp_path / "docs")))
    )
    assert len(plans) > 1
    assert not re.search(
        r"EvalPython|InPandas|InArrow|ExistingRDD|CartesianProduct|NestedLoopJoin",
        "".join(plans),
    )


def test_pickled_models_and_templates_work_without_library_installed():
    script = """
import pickle, sys
import pyarrow as pa
sys.modules["tillstar"] = sys.modules["sentencepiece"] = None
model, template = pickle.load(sys.stdin.buffer)
print(model.decode(model.encode(pa.array([template.render([("user", "hi")])[0]])))[0])
"""
    payload = cloudpickle.dumps((load_model(), TAGGED_TEMPLATE))
    stdout = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, check=True
    ).stdout
    assert stdout.strip() == b"<turn>user<text>hi</turn>"
