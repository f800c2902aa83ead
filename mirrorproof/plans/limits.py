"""Size thresholds for choosing between query plans. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntConf:
    """An integer Spark setting with a default."""

    setting: str
    default: int

    def of(self, frame: DataFrame) -> int:
        """Return the value configured in the Spark session of ``frame``, or the default."""
        return int(frame.sparkSession.conf.get(self.setting, str(self.default)))


# Approximate record count above which a key is split across several tasks.
TASK_ROWS = IntConf("spark.mirrorproof.taskRows", 100_000)

# Maximum measured size at which one side of a join is broadcast.
BROADCAST_BYTES = IntConf("spark.mirrorproof.broadcastBytes", 64 * 1024 * 1024)

# Maximum record count at which a lookup table (key ranges, families) is inlined into a plan.
INLINE_ROWS = IntConf("spark.mirrorproof.inlineRows", 20_000)

# Approximate maximum number of chunks per hot key; larger inputs produce larger chunks.
MAX_PIECES = 10_000

# Number of sampled records per chunk. Higher values give more evenly sized chunks.
SAMPLES_PER_CHUNK = 16
