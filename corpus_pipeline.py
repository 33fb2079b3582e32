"""Filter, deduplicate, redact, mix and tokenize the ``documents`` table of a directory."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm import stages
from tablewarden.llm.queries import read_table
from tablewarden.llm.secret_scan import LEDGER_SETTING
from tablewarden.plans.staging import create_scratch_folder, staging_scope
from tablewarden.session import build_session
from tablewarden.sources import files

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("simhash_near_dedup", stages.keep_one_of_each_group),
    ("secret_scan", stages.remove_secrets),
    ("source_mixing", stages.mix_sources),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each output in shared storage for the next stage to read.

    An output is deleted once the next is fully written, so at most two corpus copies are staged.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage_fn in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with staging_scope(spark):
            result = stage_fn(spark, docs, sf_dir)
            result.write.parquet(stage_dir, mode="append")
        if previous_dir:
            files.remove_now(spark, previous_dir)
        docs = spark.read.schema(result.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="new folder for the token ids")
    parser.add_argument(
        "--ledger", help="folder that remembers the texts scanned for secrets"
    )
    args = parser.parse_args()
    settings = {LEDGER_SETTING: args.ledger} if args.ledger else {}
    run(build_session(settings=settings), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
