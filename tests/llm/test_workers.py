import gc
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorewright.llm.language import identify
from scorewright.llm.near_duplicates import sketch_documents
from scorewright.llm.packing import pack_corpus

TASKS = 8 * (os.cpu_count() or 1)


def tokenizers(spark):
    """How many tokenizers the session's Python workers hold."""

    def count(batches):
        held = {type(x).__name__ for x in gc.get_objects()}
        yield pa.RecordBatch.from_pydict({"n": [int("WordTokenizer" in held)]})

    return spark.range(0, TASKS, 1, TASKS).mapInArrow(count, "n long").agg(F.sum("n")).first()[0]


@pytest.mark.parametrize("later", [lambda docs: sketch_documents(docs, 3), lambda docs: identify(docs, None)])
def test_later_operators_do_not_carry_the_tokenizer_along(spark, later):
    docs = spark.range(0, 10 * TASKS, 1, TASKS).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("one more text"), "id").alias("text"))
    assert pack_corpus(docs).count() == 10 * TASKS
    assert tokenizers(spark) > 0
    later(docs).write.format("noop").mode("overwrite").save()
    assert tokenizers(spark) == 0
