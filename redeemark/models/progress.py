"""Training checkpoints that let a restarted job resume from the last saved round."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from redeemark.models.trees import Node
from redeemark.sources import files


@dataclass(frozen=True)
class CheckpointStore:
    """A directory of incremental checkpoints, each a small file with the trees and reports since the previous one."""

    spark: SparkSession
    path: str

    def load(self) -> tuple[list[list[Node]], list[list]]:
        """Load all checkpointed trees and reports, in order."""
        checkpoints = [
            json.loads(files.read_first_line(self.spark, path))
            for path in files.find(self.spark, f"{self.path}/*.json")
        ]
        trees = [
            [Node(*node) for node in tree]
            for checkpoint in checkpoints
            for tree in checkpoint["trees"]
        ]
        return trees, [
            report for checkpoint in checkpoints for report in checkpoint["reports"]
        ]

    def add(
        self, last_round: int, trees: Sequence[Sequence[Node]], reports: Sequence[tuple]
    ) -> None:
        """Checkpoint the rounds up to ``last_round``, using a temporary file that is renamed once fully written."""
        temp_path = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
        files.write_text(
            self.spark, temp_path, json.dumps({"trees": trees, "reports": reports})
        )
        files.rename(self.spark, temp_path, f"{self.path}/{last_round:09d}.json")
