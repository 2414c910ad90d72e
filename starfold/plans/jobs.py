"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables and returns
the result DataFrame with the parameters the service uses (export time 2024-04-01, 30-day
windows, top 10 and so on). Jobs that persist tables take an output folder as well; when it is
omitted they write under the cluster's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.measures import AS_OF, ts_ntz
from starfold.operators import account_data as ad
from starfold.operators import affinity as af
from starfold.operators import audit as au
from starfold.operators import changes as ch
from starfold.operators import fair_scores as fs
from starfold.operators import feed_analytics as fa
from starfold.operators import identity as idn
from starfold.operators import imports as im
from starfold.operators import listings as ls
from starfold.operators import platform as pf
from starfold.operators import prediction as pr
from starfold.operators import recommend as rc
from starfold.operators import restore as rst
from starfold.operators import reviews as rv
from starfold.operators import snapshot as sn
from starfold.operators import store_analytics as sa
from starfold.operators import user_analytics as ua
from starfold.operators import validation as vd
from starfold.operators import visits as vs
from starfold.plans import reports as rp
from starfold.schemas import SCHEMAS
from starfold.session import materialize, scratch_path
from starfold.sources import ingest as ig
from starfold.sources.sinks import export_json, read_json, read_written, write_table
from starfold.sources.tables import load_tables, read_feed, read_table
from starfold.streaming import quota as qt
from starfold.streaming import rating_stream as rs

# End of the two weeks of request feeds that follow the snapshot.
FEED_END = dt.datetime(2024, 4, 15, 0, 0, 0)


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    return sa.store_summary(load_tables(spark, root))


def store_statistics(spark: SparkSession, root: str) -> DataFrame:
    return sa.store_statistics(load_tables(spark, root))


def store_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return sa.store_daily_trend(load_tables(spark, root), AS_OF, 30)


def store_daily_analytics(spark: SparkSession, root: str) -> DataFrame:
    return sa.store_daily_analytics(load_tables(spark, root), AS_OF, 30)


def store_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sa.store_rating_distribution(load_tables(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return sa.top_customers(load_tables(spark, root), k=10)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return sa.customer_segments(load_tables(spark, root))


def sentiment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return sa.sentiment_breakdown(load_tables(spark, root))


def store_vs_overall(spark: SparkSession, root: str) -> DataFrame:
    return sa.store_vs_overall(load_tables(spark, root))


def store_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return sa.store_scorecard(load_tables(spark, root), AS_OF)


def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ua.user_rating_stats(load_tables(spark, root))


def user_insights(spark: SparkSession, root: str) -> DataFrame:
    return ua.user_insights(load_tables(spark, root))


def user_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return ua.user_daily_trend(load_tables(spark, root), AS_OF, 30)


def favorite_stores(spark: SparkSession, root: str) -> DataFrame:
    return ua.favorite_stores(load_tables(spark, root), k=5)


def user_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ua.user_rating_distribution(load_tables(spark, root))


def user_preferences(spark: SparkSession, root: str) -> DataFrame:
    return ua.user_preferences(load_tables(spark, root))


def platform_totals(spark: SparkSession, root: str) -> DataFrame:
    return pf.platform_totals(load_tables(spark, root), AS_OF, 30)


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return pf.rating_distribution(load_tables(spark, root))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    return pf.top_stores(load_tables(spark, root), k=5)


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    return pf.recent_activity(load_tables(spark, root), AS_OF, 7, 10)


def system_health(spark: SparkSession, root: str) -> DataFrame:
    return pf.system_health(load_tables(spark, root))


def platform_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return pf.platform_daily_trend(load_tables(spark, root), AS_OF, 30)


def engagement_by_role(spark: SparkSession, root: str) -> DataFrame:
    return pf.engagement_by_role(load_tables(spark, root))


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    return pf.store_performance(load_tables(spark, root))


def location_distribution(spark: SparkSession, root: str) -> DataFrame:
    return pf.location_distribution(load_tables(spark, root), k=10)


def search_stores(spark: SparkSession, root: str, term: str = "m_rk") -> DataFrame:
    return ls.search_stores(load_tables(spark, root), term)


def paginate_stores(spark: SparkSession, root: str, page: int = 3, limit: int = 20) -> DataFrame:
    return ls.paginate_stores(load_tables(spark, root), "name", "asc", page, limit)


def list_stores(spark: SparkSession, root: str, search: str = "bakery") -> DataFrame:
    return ls.list_stores(load_tables(spark, root), search, "name", "asc")


def list_stores_admin(spark: SparkSession, root: str, search: str = "harbor") -> DataFrame:
    return ls.list_stores_admin(load_tables(spark, root), search, "average_rating", "desc")


def list_users(spark: SparkSession, root: str, role: str = "store_owner", search: str = ""
               ) -> DataFrame:
    return ls.list_users(load_tables(spark, root), search, role, "email", "asc")


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return ls.user_profiles(load_tables(spark, root))


def user_details(spark: SparkSession, root: str) -> DataFrame:
    return ls.user_details(load_tables(spark, root))


def store_details(spark: SparkSession, root: str, viewer_id: int = 4) -> DataFrame:
    return ls.store_details(load_tables(spark, root), viewer_id=viewer_id)


def owner_stores(spark: SparkSession, root: str) -> DataFrame:
    return ls.owner_stores(load_tables(spark, root))


def user_store_rating(spark: SparkSession, root: str) -> DataFrame:
    """Current rating of every (user, store) pair named by a submission in the request feed."""
    changes = read_feed(spark, root, "rating_changes")
    pairs = (changes.filter((changes["action"] == "submit") & changes["store_id"].isNotNull())
             .select("user_id", "store_id").distinct())
    return ls.user_store_rating(load_tables(spark, root), pairs)


def user_rating_history(spark: SparkSession, root: str) -> DataFrame:
    return ls.user_rating_history(load_tables(spark, root))


def owner_store_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ls.owner_store_ratings(load_tables(spark, root))


def recent_store_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ls.recent_store_ratings(load_tables(spark, root), k=50)


def recent_user_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ls.recent_user_ratings(load_tables(spark, root), k=5)


def rating_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ls.rating_ledger(load_tables(spark, root))


def scope_to_roles(spark: SparkSession, root: str,
                   roles: tuple[str, ...] = ("store_owner", "system_admin")) -> DataFrame:
    t = load_tables(spark, root)
    return ls.scope_to_roles(t, t.ratings, list(roles))


def recommend_stores(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rc.recommend_stores(load_tables(spark, root), k=k)


def also_liked_stores(spark: SparkSession, root: str) -> DataFrame:
    return af.also_liked_stores(load_tables(spark, root), k=10)


def predict_ratings(spark: SparkSession, root: str, cut: dt.datetime = dt.datetime(2024, 3, 2),
                    out_dir: str | None = None) -> DataFrame:
    """Learn from the ratings made before ``cut`` and predict the later ones. The model is saved, and
    the predictions come from it as read back; their error is written beside a plain guess's."""
    ratings = load_tables(spark, root).ratings
    later = F.coalesce(F.col("created_at") >= ts_ntz(cut), F.lit(False))
    learned = ratings.filter(~later)
    out = _out(spark, out_dir, "predict_ratings")
    pr.learn(learned).save(f"{out}/model")
    predicted = pr.predict(pr.load_model(spark, f"{out}/model"), ratings.filter(later).select(
        "id", "user_id", "store_id", "rating"))
    path = write_table(predicted, out, "predicted_ratings")
    predicted = read_written(spark, path, predicted)
    write_table(pr.report_errors(learned, predicted), out, "prediction_error")
    return predicted


def trending_stores(spark: SparkSession, root: str) -> DataFrame:
    return rc.trending_stores(load_tables(spark, root), AS_OF, days=7, k=5)


# --- change sets -----------------------------------------------------------------------------


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def _publish(spark: SparkSession, out: str, table: DataFrame, name: str,
             rejected: DataFrame, rejects_name: str) -> DataFrame:
    """Write the new table and the refused requests; return the table as written."""
    path = write_table(table, out, name)
    write_table(rejected, out, rejects_name)
    return read_table(spark, out, name) if name in SCHEMAS else spark.read.parquet(path)


def apply_signups(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Register the account request feed and publish users plus the refused requests."""
    t = load_tables(spark, root)
    res = ch.register_users(t, read_feed(spark, root, "signups"))
    out = _out(spark, out_dir, "apply_signups")
    return _publish(spark, out, res.table, "users", res.rejected, "signup_rejects")


def signup_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ch.register_users(t, read_feed(spark, root, "signups")).rejected


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    return vd.validate_signups(read_feed(spark, root, "signups"))


def apply_store_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create stores from the administrators' request feed and publish stores plus refusals."""
    t = load_tables(spark, root)
    res = ch.create_stores(t, read_feed(spark, root, "store_requests"))
    out = _out(spark, out_dir, "apply_store_requests")
    return _publish(spark, out, res.table, "stores", res.rejected, "store_request_rejects")


def store_request_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ch.create_stores(t, read_feed(spark, root, "store_requests")).rejected


def validate_store_requests(spark: SparkSession, root: str) -> DataFrame:
    return vd.validate_store_requests(read_feed(spark, root, "store_requests"))


def apply_profile_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply profile edits and publish users plus the refused edits."""
    t = load_tables(spark, root)
    res = ch.update_profiles(t, read_feed(spark, root, "profile_changes"))
    out = _out(spark, out_dir, "apply_profile_changes")
    return _publish(spark, out, res.table, "users", res.rejected, "profile_change_rejects")


def profile_change_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ch.update_profiles(t, read_feed(spark, root, "profile_changes")).rejected


def validate_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    return vd.validate_rating_changes(read_feed(spark, root, "rating_changes"))


def merge_ratings(spark: SparkSession, root: str) -> ch.RatingMerge:
    """The rating feed merged into the snapshot (not yet written)."""
    return ch.merge_rating_changes(load_tables(spark, root), read_feed(spark, root, "rating_changes"))


def apply_rating_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the rating feed and publish ratings, refusals, inserts and touched stores' figures."""
    m = merge_ratings(spark, root)
    out = _out(spark, out_dir, "apply_rating_changes")
    table = _publish(spark, out, m.table, "ratings", m.rejected, "rating_change_rejects")
    write_table(m.inserts, out, "rating_inserts")
    totals = ch.store_totals(load_tables(spark, root).ratings)
    write_table(ch.touched_store_stats(totals, m.applied), out, "touched_store_stats")
    m.release()
    return table


def _merge_output(spark: SparkSession, root: str, name: str, derive) -> DataFrame:
    """Run the rating merge, write ``derive(merge, tables)`` as table ``name``, release the
    merge's cached stages and return the written table."""
    t = load_tables(spark, root)
    m = ch.merge_rating_changes(t, read_feed(spark, root, "rating_changes"))
    out = _out(spark, None, name)
    path = write_table(derive(m, t), out, name)
    m.release()
    return spark.read.parquet(path)


def rating_change_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _merge_output(spark, root, "rating_change_rejects", lambda m, t: m.rejected)


def touched_store_stats(spark: SparkSession, root: str) -> DataFrame:
    return _merge_output(spark, root, "touched_store_stats",
                         lambda m, t: ch.touched_store_stats(ch.store_totals(t.ratings), m.applied))


def store_standing_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Every store's mean and count at the end of each day on which its ratings changed."""
    return _merge_output(spark, root, "store_standing_by_day",
                         lambda m, t: ch.standing_by_day(ch.store_totals(t.ratings), m.applied))


def advance_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply all request feeds together in time order; write the three tables and the refused requests
    of each feed, and report every store afterwards."""
    feeds = [read_feed(spark, root, name) for name in (
        "signups", "store_requests", "profile_changes", "rating_changes")]
    result = sn.advance(load_tables(spark, root), *feeds)
    out = _out(spark, out_dir, "advance_snapshot")
    for name in ("users", "stores", "ratings"):
        write_table(getattr(result.tables, name), out, name)
    write_table(result.refused, out, "refused_requests")
    path = write_table(result.figures, out, "store_figures")
    result.merge.release()
    return read_written(spark, path, result.figures)


def assign_rating_ids(spark: SparkSession, root: str) -> DataFrame:
    return _merge_output(spark, root, "rating_inserts", lambda m, t: m.inserts)


def refreshed_store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store counts and means after the two weeks of rating requests are merged."""
    return _merge_output(spark, root, "refreshed_store_summary", lambda m, t: sa.store_summary(
        t.replace(ratings=m.table)).select("id", "name", "total_ratings", "average_rating"))


def refreshed_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Scorecards two weeks on (as of 2024-04-15), after the rating requests are merged."""
    return _merge_output(spark, root, "refreshed_scorecards", lambda m, t: sa.store_scorecard(
        t.replace(ratings=m.table), FEED_END))


# --- reports ---------------------------------------------------------------------------------


def owner_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return rp.owner_dashboard(load_tables(spark, root), AS_OF)


def _with_entries(spark: SparkSession, out: str, name: str, entries: DataFrame, entries_name: str,
                  section: str, report) -> DataFrame:
    """Write ``entries``, a folder for each value of ``section``, and beside them the report that
    ``report(entries)`` sums up from them; return the report as written."""
    path = write_table(entries, out, entries_name, partition_by=(section,))
    result = report(read_written(spark, path, entries))
    return read_written(spark, write_table(result, out, name), result)


def owner_analytics(spark: SparkSession, root: str, days: int = 30,
                    out_dir: str | None = None) -> DataFrame:
    """The owners' report, written as table ``owner_analytics`` with every store's customers beside
    it as table ``customer_segments``."""
    t = load_tables(spark, root)
    return _with_entries(
        spark, _out(spark, out_dir, "owner_analytics"), "owner_analytics", sa.customer_segments(t),
        "customer_segments", "customer_type",
        lambda segments: rp.owner_analytics(t, AS_OF, days, segments=segments))


def admin_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return rp.admin_dashboard(load_tables(spark, root), AS_OF)


def admin_analytics(spark: SparkSession, root: str, days: int = 30,
                    out_dir: str | None = None) -> DataFrame:
    """The administrators' report, written as table ``admin_analytics`` with every store's
    performance beside it as table ``store_performance``."""
    t = load_tables(spark, root)
    return _with_entries(
        spark, _out(spark, out_dir, "admin_analytics"), "admin_analytics", rp.performance_by_star(t),
        "store_performance", "stars",
        lambda performance: rp.admin_analytics(t, AS_OF, days, performance))


def user_insights_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.user_insights_report(load_tables(spark, root), AS_OF)


def recommendation_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.recommendation_report(load_tables(spark, root), AS_OF, k=10)


def user_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.user_stats_report(load_tables(spark, root))


def rating_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.rating_stats_report(load_tables(spark, root))


# --- sources, audit, identity and feeds ------------------------------------------------------


def ingest_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the three exports with their schemas, persist them typed, report row counts."""
    _, counts = ig.ingest_snapshot(spark, root, _out(spark, out_dir, "ingest_snapshot"))
    return counts


def restore_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the exports into empty tables under ``restored``, write what they refuse under
    ``quarantine``, and list refused and added rows."""
    out = _out(spark, out_dir, "restore_snapshot")
    restored = rst.restore_snapshot(load_tables(spark, root))
    for name in ("users", "stores", "ratings"):
        write_table(getattr(restored.tables, name), out + "/restored", name)
        write_table(restored.refused[name], out + "/quarantine", "refused_" + name)
    return restored.report


def export_store_summary_json(spark: SparkSession, root: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Every store's summary written as JSON documents (nulls kept) and read back."""
    path = _out(spark, out_dir, "export_store_summary_json") + "/store_summary.json"
    return ig.export_store_summary_json(sa.store_summary(load_tables(spark, root)), path)


def user_data_export(spark: SparkSession, root: str, out_dir: str | None = None,
                     user_id: int | None = None) -> DataFrame:
    """Everything held under every user's account, or one user's, written as a JSON document each
    (nulls kept, files gzipped) and read back."""
    feeds = [read_feed(spark, root, name) for name in ("rating_changes", "profile_changes", "request_log")]
    held = ad.user_data_export(load_tables(spark, root), *feeds, user_id=user_id)
    path = export_json(held, _out(spark, out_dir, "user_data_export") + "/accounts.json", compression="gzip")
    return read_json(spark, path, held)


def audit_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Constraint breaches of the snapshot, written as a table and read back."""
    out = _out(spark, out_dir, "audit_snapshot")
    path = write_table(au.audit_constraints(load_tables(spark, root)), out, "constraint_breaches")
    return spark.read.parquet(path)


def cascade_delete(spark: SparkSession, root: str, out_dir: str | None = None,
                   user_divisor: int = 97, store_divisor: int = 89) -> DataFrame:
    """Delete users with ids divisible by 97 and stores with ids divisible by 89 under the
    restrict rule; write the three tables and report every affected row."""
    t = load_tables(spark, root)
    users = t.users.filter(F.col("id") % user_divisor == 0).select("id")
    stores = t.stores.filter(F.col("id") % store_divisor == 0).select("id")
    new, report = ch.cascade_delete(t, users, stores, on_owner="restrict")
    out = _out(spark, out_dir, "cascade_delete")
    for name in ("users", "stores", "ratings"):
        write_table(getattr(new, name), out, name)
    return report


def import_ratings(spark: SparkSession, root: str, lines: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Load ratings that name user and store by email; write the ratings table and a quarantine of
    the lines that could not be loaded, and report what became of every line."""
    t = load_tables(spark, root)
    judged = materialize(im.judge_lines(t, lines), "import-lines")
    out = _out(spark, out_dir, "import_ratings")
    write_table(im.with_imported(t, judged), out, "ratings")
    judged.filter("outcome in ('unknown', 'invalid')").write.parquet(f"{out}/quarantine.parquet")
    return judged.select("seq", "user_id", "store_id", "outcome")


def normalize_emails(spark: SparkSession, root: str) -> DataFrame:
    return idn.normalize_emails(load_tables(spark, root))


def email_collisions(spark: SparkSession, root: str) -> DataFrame:
    return idn.email_collisions(load_tables(spark, root))


def resolve_emails(spark: SparkSession, root: str) -> DataFrame:
    return idn.resolve_emails(load_tables(spark, root), read_feed(spark, root, "signups"))


def log_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return fa.log_customer_segments(load_tables(spark, root), read_feed(spark, root, "rating_changes"))


def approx_unique_raters(spark: SparkSession, root: str) -> DataFrame:
    return fa.approx_unique_raters(read_feed(spark, root, "rating_changes"))


def store_conversion(spark: SparkSession, root: str) -> DataFrame:
    return vs.store_conversion(load_tables(spark, root).stores, read_feed(spark, root, "request_log"))


def search_demand(spark: SparkSession, root: str) -> DataFrame:
    return vs.search_demand(load_tables(spark, root).stores, read_feed(spark, root, "request_log"))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return vs.visitor_sessions(load_tables(spark, root).stores, read_feed(spark, root, "request_log"))


def store_turning_points(spark: SparkSession, root: str) -> DataFrame:
    return rv.store_turning_points(load_tables(spark, root))


def fair_store_scores(spark: SparkSession, root: str) -> DataFrame:
    return fs.fair_store_scores(load_tables(spark, root))


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return rv.complaint_words(load_tables(spark, root), k=10)


def user_ratings_page(spark: SparkSession, root: str) -> DataFrame:
    """Second page of every user's history by store name."""
    return ls.user_ratings_page(load_tables(spark, root), "store_name", "asc", page=2, limit=20)


def store_ratings_page(spark: SparkSession, root: str) -> DataFrame:
    """Second page of every owned store's ratings, best first."""
    return ls.store_ratings_page(load_tables(spark, root), "rating", "desc", page=2, limit=20)


def request_quota(spark: SparkSession, root: str) -> DataFrame:
    return qt.request_quota(read_feed(spark, root, "request_log"))


def stream_request_quota(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming quota over the request log until the available files are consumed and
    return the count of every window."""
    out = _out(spark, out_dir, "stream_request_quota")
    query = qt.stream_request_quota(spark, root, out + "/quota", out + "/checkpoint")
    query.awaitTermination()
    return qt.current_quota(spark, out + "/quota")


# --- streams ---------------------------------------------------------------------------------


def _run_rating_stream(spark: SparkSession, root: str, out: str, comments: bool = True):
    query, state = rs.start_rating_stream(spark, root, root, out + "/state", out + "/checkpoint", comments=comments)
    query.awaitTermination()
    return state


def stream_rating_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read the rating feed as a stream on top of the snapshot; return the current table."""
    return _run_rating_stream(spark, root, _out(spark, out_dir, "stream_rating_changes")).current_ratings()


def stream_store_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per store touched by the streamed feed, its last emitted mean and count. The state is a folder of its
    own, as it holds no comments and so cannot be continued by ``stream_rating_changes``."""
    out = _out(spark, out_dir, "stream_store_stats") + "/store-stats"
    return rs.final_store_stats(_run_rating_stream(spark, root, out, comments=False))
