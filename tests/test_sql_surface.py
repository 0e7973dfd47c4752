"""SQL users get the same answers as the DataFrame reports."""

from seatflow.plans import jobs


def test_route_functions_match_reports(spark, sf_dir):
    got = {r.route_id: tuple(r) for r in jobs.sql_route_functions(spark, sf_dir).collect()}
    pop = {r.route_id: r.popularity for r in jobs.route_popularity_recent(spark, sf_dir).collect()}
    stats = {r.route_id: tuple(r)[1:] for r in jobs.route_statistics(spark, sf_dir).collect()}
    want = {rid: (rid, pop[rid], *stats[rid]) for rid in stats}
    assert got == want


def test_views_are_registered(spark, sf_dir):
    jobs.sql_route_functions(spark, sf_dir)
    n_view = spark.sql("SELECT count(*) AS n FROM schedule_occupancy_summary").collect()[0].n
    assert n_view == jobs.schedule_occupancy_summary(spark, sf_dir).count()
    shares = spark.sql(
        "SELECT report_date, sum(percentage_of_daily_issues) AS s FROM data_quality_metrics GROUP BY report_date"
    ).collect()
    assert all(abs(r.s - 100.0) < 1e-9 for r in shares)
    one = spark.sql("SELECT * FROM get_route_statistics(1001, 30)").collect()
    assert len(one) == 1
