"""Run one corpus query: ``python -m costloom.llm near_dedup --data FOLDER --output FOLDER``."""

import argparse

from costloom.llm.queries import QUERIES
from costloom.session import cluster_session, local_session

queries_by_name = {query.__name__: query for query in QUERIES}
parser = argparse.ArgumentParser(
    prog="costloom.llm", description="Prepare a text corpus for training."
)
parser.add_argument("name", choices=queries_by_name)
parser.add_argument(
    "--data",
    required=True,
    help="the folder with the documents, labels and benchmark tables",
)
parser.add_argument("--output", required=True, help="a new folder for the result")
parser.add_argument(
    "--local",
    action="store_true",
    help="run on this machine with settings for small data",
)
options = parser.parse_args()
session = local_session() if options.local else cluster_session()
queries_by_name[options.name](session, options.data).write.parquet(options.output)
