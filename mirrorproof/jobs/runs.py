"""State for resumable verification: run metadata and inputs partitioned by step."""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mirrorproof.model import CELL
from mirrorproof.operators.scope import Scope
from mirrorproof.operators.sides import union_cells_with_side
from mirrorproof.plans.staging import get_checkpoint_dir
from mirrorproof.sources.cells import Replicas
from mirrorproof.sources.folders import HadoopFolder
from mirrorproof.sources.saved import SavedTable
from mirrorproof.sources.tables import save_table


class RunMismatchError(ValueError):
    """Raised when a folder contains progress from a run with different inputs or options."""


class VerificationRun:
    """A verification run whose progress is stored in ``folder``.

    The first attempt saves hashes of the table addresses, peer ID, scope and extra parameters
    (``terms``) to ``<folder>/run``. Resuming with different values raises ``RunMismatchError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        replicas: Replicas,
        peer_id: str,
        folder: str,
        scope: Scope,
        **terms: object,
    ):
        source, peer = replicas.open(spark, peer_id)
        self.cells = union_cells_with_side(
            {"source": scope.apply(source), "peer": peer}
        )
        terms |= {"source": replicas.source, "peer": (peer_id, replicas.peers[peer_id])}
        param_hashes = {
            name: _digest(value) for name, value in {**terms, "scope": scope}.items()
        }

        metadata_table = SavedTable(spark, f"{folder}/run")
        if metadata_table.exists():
            metadata = metadata_table.read().first().asDict()
        else:
            metadata = {"run_id": uuid.uuid4().hex, **param_hashes}
            columns = (lit(value).alias(name) for name, value in metadata.items())
            metadata_table.replace(spark.range(1, numPartitions=1).select(*columns))
        if changed_params := [
            name for name in param_hashes if metadata.get(name) != param_hashes[name]
        ]:
            raise RunMismatchError(
                f"{folder} holds a run that differs in: {', '.join(changed_params)}"
            )
        self._id = metadata["run_id"]

    def split(self, cells_with_step: DataFrame, layout: str) -> DataFrame:
        """Save and return the cells partitioned by step and side, so a step reads only its data.

        The input tables are scanned once per run and ``layout``, without a shuffle. The copy is
        stored in the checkpoint directory and rebuilt on resume if it has expired.
        """
        spark = cells_with_step.sparkSession
        staging_folder = HadoopFolder(
            spark, f"{get_checkpoint_dir(spark)}/steps-{self._id}/{layout}"
        )
        if staging_folder.holds("_SUCCESS"):
            return spark.read.schema(cells_with_step.schema).parquet(
                staging_folder.location
            )
        return save_table(
            cells_with_step, staging_folder.location, partition_by=["step", "side"]
        )


def get_step_cells(
    partitioned_cells: DataFrame, step: int
) -> tuple[DataFrame, DataFrame]:
    """Return one step's source and peer cells from the output of ``VerificationRun.split``."""
    source, peer = (
        partitioned_cells.where(f"step = {step} AND side = '{side}'")
        for side in ("source", "peer")
    )
    return source.select(*CELL), peer.select(*CELL)


def _digest(value: object) -> str:
    """Hash a value to avoid storing it in plain text, as table options may contain a password."""
    return hashlib.sha256(repr(value).encode()).hexdigest()
