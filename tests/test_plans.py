"""Physical plans: pushdown into the scans, broadcasts of bounded sides, no Python evaluation."""

from paddock.plans import analysis, presentation
from paddock.sources.layouts import FeedTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_read_pushes_the_date_into_the_scan(spark, small):
    plan = _plan(FeedTables(spark, small).read_delivery("results", "2021-03-28").select("raceId"))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan
    assert "ReadSchema: struct<raceId:bigint,file_date:string>" in plan


def test_leaders_use_a_top_k_not_a_full_sort(spark, small):
    scores = presentation.final_scores(spark, small)
    plan = _plan(analysis.leaders(scores, "driver_name", 5, 0))
    assert "TakeOrderedAndProject" in plan


def test_season_queries_join_only_the_seasons_races(spark, small):
    for job in (analysis.run_season_summary, analysis.run_driver_season_totals, analysis.run_points_races_by_driver,
                analysis.run_points_races_by_year_driver, analysis.run_season_points_rank,
                analysis.run_drivers_per_nationality, analysis.run_season_results, presentation.run_race_report):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join LeftSemi") > plan.index("Join Inner"), job.__name__
