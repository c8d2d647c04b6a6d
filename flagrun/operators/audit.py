"""Box scores checked against the event logs of the same matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.operators.possessions import MatchAnalysis
from flagrun.operators.timeline import FLAG_COLUMNS, FLAG_KINDS, flag_kind

#: Roster counters and the kind of flag event that each one counts.
AUDITED = {"captures": "capture", "grabs": "grab", "drops": "drop", "returns": "return"}


def audit_match_logs(analysis: MatchAnalysis) -> DataFrame:
    """Per eligible match, name and counter: the box score's count and the log's, where they differ.

    Covers matches that the possession analysis rejects, too.  A name that only one of the
    two has counts 0 in the other; identical rows count once.  Roster and log are shuffled
    together, once, by match id.
    """
    log = analysis.t.flag_log.where(F.col("label").isin(*FLAG_KINDS)).select(*FLAG_COLUMNS)
    rows = (analysis.t.roster.unionByName(log, allowMissingColumns=True)
            .repartition("match_id").dropDuplicates()
            .join(analysis.context.select("match_id"), "match_id", "left_semi"))
    kind = flag_kind(F.col("label"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    counts = rows.groupBy("match_id", "player").agg(F.array(*[
        F.struct(F.lit(counter).alias("counter"), count(F.sum(counter)).alias("box_count"),
                 F.count_if(kind == event).alias("log_count"))
        for counter, event in AUDITED.items()]).alias("counts"))
    return (counts.select("match_id", "player", F.inline("counts"))
            .where("box_count <> log_count"))
