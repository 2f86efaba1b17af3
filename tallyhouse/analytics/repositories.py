"""Repository activity, growth and contributor metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
)

from tallyhouse.functions.times import day_of, month_start, week_start
from tallyhouse.functions.values import (
    first_matching_label,
    coalesce_zero,
    ref_kind,
    repository_owner,
    coalesce_empty,
)
from tallyhouse.functions.windows import preceding_rows_window
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.unions import union_padded
from tallyhouse.plans.facts import Facts


def compute_contributor_growth(pushes: DataFrame) -> DataFrame:
    """Count active, first-time and cumulative contributors per repository and day."""
    first_push_date = F.min("event_date").over(Window.partitionBy("repo", "actor"))
    daily_counts = (
        pushes.select("repo", "actor", day_of("created_at").alias("event_date"))
        .distinct()
        .withColumn("is_new", col("event_date") == first_push_date)
        .groupBy("repo", "event_date")
        .agg(
            count("*").alias("contributors"),
            count_if("is_new").alias("new_contributors"),
        )
    )
    running_total_cols = {"contributors_to_date": "new_contributors"}
    return with_running_totals(daily_counts, ["repo"], "event_date", running_total_cols)


def get_daily_top_repositories(pushes: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` repositories per day by commit count, breaking ties by ascending name."""
    daily_totals = pushes.groupBy(day_of("created_at").alias("event_date"), "repo").agg(
        coalesce_zero(F.sum("commit_count")).alias("total_commits"),
        count("*").alias("total_pushes"),
        count_distinct("actor").alias("unique_contributors"),
    )
    top_repos = top_k_per_group(
        daily_totals, ["event_date"], [desc("total_commits"), "repo"], k
    )
    return top_repos.select("event_date", "place", *daily_totals.columns[1:])


def get_weekly_trending_repositories(facts: Facts, k: int = 10) -> DataFrame:
    """Return the top ``k`` repositories per week by week-over-week increase in active users."""
    repo_window = Window.partitionBy("repo").orderBy(unix_date("week_start"))
    growing_repos = (
        facts.activity()
        .groupBy(week_start("created_at").alias("week_start"), "repo")
        .agg(count_distinct("actor").alias("actors"))
        .withColumn(
            "previous_actors",
            coalesce_zero(F.sum("actors").over(repo_window.rangeBetween(-7, -7))),
        )
        .withColumn("gain", col("actors") - col("previous_actors"))
        .filter(col("gain") > 0)
    )
    top_repos = top_k_per_group(
        growing_repos, ["week_start"], [desc("gain"), "repo"], k
    )
    return top_repos.select("week_start", "place", *growing_repos.columns[1:])


def compute_monthly_totals(pushes: DataFrame) -> DataFrame:
    """Roll up monthly push, commit, contributor and repository counts by repository, owner and site.

    The two distinct counts are aggregated separately and then merged, because a single rollup
    would make Spark expand every row into nine.
    """
    month = month_start("created_at").alias("month_start")
    actor_totals = (
        pushes.groupBy(month, "repo", "actor")
        .agg(count("*").alias("pushes"), F.sum("commit_count").alias("commits"))
        .withColumn("owner", repository_owner("repo"))
    )
    repositories = actor_totals.select("month_start", "owner", "repo").distinct()

    group_cols = ["month_start", "owner", "repo"]
    grouping_sets = [group_cols, group_cols[:2], group_cols[:1]]
    activity_totals = actor_totals.groupingSets(grouping_sets, *group_cols).agg(
        F.sum("pushes").alias("pushes"),
        F.sum("commits").alias("commits"),
        count_distinct("actor").alias("contributors"),
    )
    repository_counts = repositories.groupingSets(grouping_sets, *group_cols).agg(
        count("*").alias("repos")
    )

    scope = first_matching_label(site=isnull("owner"), owner=isnull("repo")).otherwise(
        "repo"
    )
    return (
        union_padded(activity_totals, repository_counts)
        .groupBy("month_start", scope.alias("scope"), "owner", "repo")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("pushes", "commits", "contributors", "repos")
            )
        )
    )


def compute_branch_activity(pushes: DataFrame) -> DataFrame:
    """Aggregate push activity per repository and ref.

    The branch with the most pushes is flagged as main, with ties broken by ascending name.
    """
    ref_totals = (
        pushes.withColumn("ref", coalesce_empty("ref"))
        .withColumn("kind", ref_kind("ref"))
        .groupBy("repo", "ref", "kind")
        .agg(
            count("*").alias("pushes"),
            F.sum("commit_count").alias("commits"),
            count_distinct("actor").alias("contributors"),
            F.max("created_at").alias("last_push"),
        )
    )
    main_branches = (
        ref_totals.filter(col("kind") == "branch")
        .groupBy("repo")
        .agg(min_by("ref", struct(-col("pushes"), "ref")).alias("ref"))
        .withColumn("is_main", lit(True))
    )
    return ref_totals.join(main_branches, ["repo", "ref"], "left").fillna(
        {"is_main": False}
    )


def compute_contributor_concentration(pushes: DataFrame) -> DataFrame:
    """Measure how concentrated each repository's pushes are among its contributors.

    Returns the top contributor's share and the minimum number of contributors that account for
    half of the pushes.

    Contributors with the same push count are grouped into one tier. A repository with ``n`` pushes
    has fewer than ``sqrt(2n)`` tiers, regardless of its number of contributors.
    """
    tiers = (
        pushes.groupBy("repo", "actor")
        .agg(count("*").alias("each"))
        .groupBy("repo", "each")
        .agg(count("*").alias("people"), F.min("actor").alias("first_actor"))
    )
    pushes_per_actor = col("each")
    actor_count = col("people")
    total_pushes = col("pushes")
    repo_window = Window.partitionBy("repo")
    higher_tiers_window = preceding_rows_window(["repo"], pushes_per_actor.desc())
    remaining_pushes = total_pushes / 2 - coalesce_zero(
        F.sum(pushes_per_actor * actor_count).over(higher_tiers_window)
    )
    actors_needed = greatest(
        lit(0), least(actor_count, ceil(remaining_pushes / pushes_per_actor))
    )
    return (
        tiers.withColumn(
            "pushes", F.sum(pushes_per_actor * actor_count).over(repo_window)
        )
        .withColumn("needed", actors_needed)
        .groupBy("repo", "pushes")
        .agg(
            F.sum(actor_count).alias("contributors"),
            max_by("first_actor", pushes_per_actor).alias("top_actor"),
            (F.max(pushes_per_actor) / total_pushes).alias("top_share"),
            F.sum("needed").alias("actors_for_half"),
        )
    )
