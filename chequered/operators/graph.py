"""Connected components over a bipartite membership graph.

Members (e.g. drivers) belong to groups (e.g. a team in a season).  Two
members are connected when they share a group, directly or through a chain.
Rather than materialising every member pair of a group - quadratic in the
group size, and a hot group may be huge - labels travel through the groups:
each round a group takes the least label of its members and each member the
least label of its groups; then every member adopts the label that its
label's own member holds, which doubles the distance labels travel, so a long
chain takes few rounds.  Both steps are ordinary aggregations with
partial aggregation, so a hot group costs one partial row per task.
Each round's labels are written to a folder shared by the cluster and read
back, which keeps the plan the same size every round (a checkpointed frame
keeps constraints of the plan it came from, and those grow round by round)
and makes a lost executor recompute one round at most.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.session import new_work_dir


def min_label_components(memberships: DataFrame, member: str, group: Sequence[str],
                         work_dir: str | None = None) -> DataFrame:
    """Label every member with the least member id of its component.

    ``memberships`` holds one row per (member, group columns); duplicates are
    removed.  Returns ``member, component_id``.  Labels only ever fall, so the
    rounds end by themselves once none changes.  Rounds are stored under
    ``work_dir`` (default: a fresh folder of the session's shared root).
    """
    spark = memberships.sparkSession
    root = (work_dir or new_work_dir(spark, "components")).rstrip("/")
    group = list(group)
    memberships.select(member, *group).distinct().write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    labels = edges.select(member).distinct().select(
        member, F.col(member).alias("label"), F.lit(True).alias("changed"))
    for round_no in itertools.count():
        path = f"{root}/labels/{round_no}"
        labels.write.parquet(path)
        stored = spark.read.parquet(path)
        if round_no > 0 and stored.where("changed").limit(1).count() == 0:
            return stored.select(member, F.col("label").alias("component_id"))
        current = stored.select(member, "label")
        group_labels = (edges.join(current, member, "inner")
                        .groupBy(*group).agg(F.min("label").alias("label")))
        offered = (edges.join(group_labels, group, "inner")
                   .groupBy(member).agg(F.min("label").alias("offered")))
        of_label = current.select(F.col(member).alias("label"), F.col("label").alias("further"))
        labels = (current.join(of_label, "label", "left").join(offered, member, "left")
                  .select(member, F.least("label", "further", "offered").alias("least"), "label")
                  .select(member, F.col("least").alias("label"),
                          (F.col("least") < F.col("label")).alias("changed")))
