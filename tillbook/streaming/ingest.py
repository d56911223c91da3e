"""Exactly-once ingestion of sales files as they land."""

from pyspark.sql import DataFrame

from tillbook import schemas
from tillbook.jobs.load import Load
from tillbook.runtime import temporary_scratch
from tillbook.sources.files import FolderTable
from tillbook.sources.monthly import Step
from tillbook.streaming.job import StreamingJob


class LandingStream(StreamingJob):
    """Runs the restartable ``load_job`` on each micro-batch of new files.

    The stream reads a table of file notifications instead of the inbox itself, because Spark's
    file source skips empty and hidden files. The table can be populated by bucket event
    notifications or by :meth:`notice_arrivals`, which lists the inbox.
    """

    def __init__(self, load_job: Load, location: str):
        super().__init__(load_job.bucket.spark, location)
        self.load = load_job
        self.notices = FolderTable(
            self.spark, f"{location}/arrivals", schemas.LISTED_FILE_SCHEMA
        )

    def poll(self) -> None:
        """Load all files that have landed since the last poll or interruption."""
        self.notice_arrivals()
        self.catch_up(self.arrivals())

    def notice_arrivals(self) -> None:
        """Append a notification for each new inbox file. A re-uploaded file counts as new."""
        with temporary_scratch(self.spark):
            files_df = self.load.bucket.list_files()
            new_files_df = files_df.join(
                self.notices.read(), files_df.columns, "left_anti"
            )
            if not (self.notices.exists() and new_files_df.isEmpty()):
                self.notices.append(new_files_df.hint("rebalance"))

    def arrivals(self) -> DataFrame:
        """Return the stream of file notifications."""
        return self.notices.read_stream()

    def store(self, batch_df: DataFrame, step: Step) -> None:
        self.load.run(batch_df.dropDuplicates(["path"]))

    def read(self) -> DataFrame:
        return self.load.warehouse.sales.table.read()
