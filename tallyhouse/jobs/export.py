"""Export events to files that consumers can replay in chronological order."""

import logging
import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.plans.events import filter_by_kinds, get_timestamped_events
from tallyhouse.plans.facts import FACT_KINDS, FactKind
from tallyhouse.runtime.folders import Folder
from tallyhouse.runtime.parallel import map_parallel
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.schemas import BIGINT, STRING, TIME
from tallyhouse.sources import Source

log = logging.getLogger(__name__)

# Spark part file name: task number, job ID, per-task file counter and extension.
PART_FILE = re.compile(r"part-(\d+)-.*c(\d+)(\..*)")

EXPORTED_EVENT = schemas.build_struct(
    event_type=STRING,
    row_position=BIGINT,
    seq=BIGINT,
    created_at=TIME,
    actor=STRING,
    repo=STRING,
)


def export_in_time_order(
    spark: SparkSession, source: Source, target: str, file_format: str = "parquet"
) -> DataFrame:
    """Write one folder per event type under ``target`` and return the exported events.

    Each file holds one range partition of a global sort and is named by its position, so reading
    a folder's files in name order yields rows in ``row_position`` order.

    Output is staged and renamed on completion, and completed folders are never overwritten, so an
    interrupted export is safe to rerun. An incomplete folder at the destination is moved aside.
    """
    documents = source.read(spark, schemas.SLIM_DOCUMENT)
    root = Folder(spark, target)

    def export_kind(kind: FactKind) -> None:
        folder = root / kind.event_type
        if folder.is_marked("SUCCESS"):
            log.warning("%s is already exported and stays as it is", folder.path)
            return
        events = get_timestamped_events(filter_by_kinds(documents, [kind]))
        projected = events.select("event_type", "seq", "created_at", "actor", "repo")
        with ScratchSpace(spark, "_export", root) as scratch:
            numbered = with_row_number(
                projected, ["created_at", "seq"], "row_position", scratch
            )
            numbered.select(*EXPORTED_EVENT.names).write.save(
                scratch.folder.path, file_format
            )
            _number_files(scratch.folder)
            if folder.exists():
                folder.move_to(root / f"_unfinished-{kind.event_type}-{uuid4().hex}")
            scratch.folder.move_to(folder)
            folder.mark("SUCCESS")

    map_parallel(spark, export_kind, FACT_KINDS)
    paths = [(root / kind.event_type).path for kind in FACT_KINDS]
    return spark.read.format(file_format).schema(EXPORTED_EVENT).load(paths)


def _number_files(folder: Folder) -> None:
    """Renumber part files with ten digits, as Spark's five would sort 100,000 before 20,000."""
    matches = filter(
        None, (PART_FILE.fullmatch(file.name) for file in folder.children())
    )
    for index, match in enumerate(
        sorted(matches, key=lambda m: (int(m[1]), int(m[2])))
    ):
        (folder / match[0]).move_to(folder / f"part-{index:010d}{match[3]}")
