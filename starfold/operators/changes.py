"""Change sets: request feeds merged into the tables with the service's checks.

Each merge gives the same result as applying the requests one at a time in ``(ts, seq)``
order, but is computed with joins, partial aggregates and per-key windows:

* validate first, pick winners second, so an invalid later request never hides a valid earlier
  one;
* "first accepted request per email" is a ``min(struct(ts, seq))`` per canonical email;
* a user's profile is the last accepted value of each field;
* the rating feed is a small state machine per (user, store) pair, solved in closed form with
  running windows (see ``merge_rating_changes``).

New ids continue from the table's largest id in ``(ts, seq)`` order via ``number_rows``.
Every merge returns ``MergeResult(table, applied, rejected)``; rejects carry a ``reason``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.measures import mean_or, ts_ntz
from starfold.functions.text import canonical_email, parse_star
from starfold.operators.new_rows import find_targets
from starfold.operators.sequence import number_rows
from starfold.operators.validation import (
    distinct_requests,
    store_rule_checks,
    with_signup_errors,
)
from starfold.sources.tables import Tables


@dataclass(frozen=True)
class MergeResult:
    """The table after the merge, the accepted requests and the refused ones with a reason."""

    table: DataFrame
    applied: DataFrame
    rejected: DataFrame


def _order() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def _max_id(df: DataFrame) -> int:
    """The largest id of a table (0 when empty): one scalar for the id high-water mark."""
    value = df.agg(F.max("id")).first()[0]
    return int(value or 0)


def _known_since(df: DataFrame, key: str, since: str) -> DataFrame:
    """Distinct ids of ``df`` as ``key``, and ``since``, from when on they exist. Rows that an earlier
    feed added carry it in a column ``born``; all others have always been there."""
    always = ts_ntz("0001-01-01 00:00:00")
    born = F.coalesce("born", always) if "born" in df.columns else always
    return df.groupBy(F.col("id").alias(key)).agg(F.min(born).alias(since))


def _unknown(since: str) -> Column:
    """True if the request's row did not exist at its ``ts``."""
    return F.coalesce(F.col(since) > F.col("ts"), F.col(since).isNull())


def with_birth(table: DataFrame, before: DataFrame) -> DataFrame:
    """Mark the rows of ``table`` that ``before`` lacks with the time they were added (``born``), so
    that requests of other feeds see them from then on only."""
    return table.withColumn("born", F.when(F.col("id") > _max_id(before), F.col("created_at")))


def _first_per(df: DataFrame, key: str, eligible: Column, alias: str) -> DataFrame:
    """Per ``key``, the smallest (ts, seq) among eligible rows (partially aggregated)."""
    return df.filter(eligible).groupBy(key).agg(F.min(_order()).alias(alias))


def stamp_rows(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Give ``new`` rows (carrying ``ts`` and ``seq``) the ids a database sequence would:
    H+1, H+2, ... in (ts, seq) order after the largest id H of ``existing``, with created_at and
    updated_at set to the request's ts. Numbering is distributed (``number_rows``)."""
    numbered = number_rows(new, [F.col("ts").asc(), F.col("seq").asc()], "id",
                           start=_max_id(existing) + 1)
    return numbered.withColumn("created_at", F.col("ts")).withColumn("updated_at", F.col("ts"))


# --- sign-ups --------------------------------------------------------------------------------


def register_users(t: Tables, signups: DataFrame) -> MergeResult:
    """Register account requests: valid, and canonical email unused by existing users and by
    earlier accepted requests. Self-registration is always ``normal_user``; an administrator's
    request keeps its role (``normal_user`` when null). Emails are stored canonical."""
    reqs = with_signup_errors(distinct_requests(signups))
    reqs = reqs.withColumn("canonical", canonical_email("email")).withColumn(
        "valid", F.size("errors") == 0
    )
    taken = t.users.select(canonical_email("email").alias("canonical")).filter(
        F.col("canonical").isNotNull()
    ).distinct().withColumn("taken", F.lit(True))
    firsts = _first_per(reqs.join(taken, "canonical", "left_anti"), "canonical",
                        F.col("valid"), "first_ok")
    judged = reqs.join(taken, "canonical", "left").join(firsts, "canonical", "left")
    reason = (F.when(~F.col("valid"), "invalid")
              .when(F.coalesce("taken", F.lit(False)), "email_taken")
              .when(F.col("first_ok") < _order(), "email_taken"))
    judged = judged.withColumn("reason", reason)
    accepted = judged.filter(F.col("reason").isNull())
    role = F.when(F.col("via") == "self", "normal_user").otherwise(
        F.coalesce(F.col("role"), F.lit("normal_user")))
    new = stamp_rows(t.users, accepted.select("seq", "ts", "name", "canonical", "address",
                                              role.alias("role")))
    new_rows = new.select("id", "name", F.col("canonical").alias("email"), "address", "role",
                          "created_at", "updated_at")
    table = t.users.unionByName(new_rows)
    return MergeResult(table, new.select("seq", "id"),
                       judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


# --- store requests --------------------------------------------------------------------------


def create_stores(t: Tables, requests: DataFrame) -> MergeResult:
    """Create stores from administrators' requests. First failing check wins: ``invalid``,
    ``email_taken`` (existing store or earlier accepted request, canonical), ``unknown_owner``,
    ``owner_not_store_owner``. Owner null or 0 means no owner."""
    reqs = distinct_requests(requests).withColumn("errors", store_rule_checks())
    reqs = reqs.withColumn("canonical", canonical_email("email")).withColumn(
        "valid", F.size("errors") == 0
    )
    owners = t.users.groupBy(F.col("id").alias("owner_id")).agg(
        F.max(F.coalesce(F.col("role") == "store_owner", F.lit(False))).alias("is_store_owner")
    ).join(_known_since(t.users, "owner_id", "owner_since"), "owner_id")
    no_owner = F.col("owner_id").isNull() | (F.col("owner_id") == 0)
    reqs = reqs.join(owners, "owner_id", "left").withColumn(
        "owner_check",
        F.when(no_owner, None)
        .when(_unknown("owner_since"), "unknown_owner")
        .when(~F.col("is_store_owner"), "owner_not_store_owner"),
    )
    taken = t.stores.select(canonical_email("email").alias("canonical")).filter(
        F.col("canonical").isNotNull()
    ).distinct().withColumn("taken", F.lit(True))
    firsts = _first_per(reqs.join(taken, "canonical", "left_anti"), "canonical",
                        F.col("valid") & F.col("owner_check").isNull(), "first_ok")
    judged = reqs.join(taken, "canonical", "left").join(firsts, "canonical", "left")
    reason = (F.when(~F.col("valid"), "invalid")
              .when(F.coalesce("taken", F.lit(False)), "email_taken")
              .when(F.col("first_ok") < _order(), "email_taken")
              .otherwise(F.col("owner_check")))
    judged = judged.withColumn("reason", reason)
    accepted = judged.filter(F.col("reason").isNull())
    new = stamp_rows(t.stores, accepted.select(
        "seq", "ts", "name", "canonical", "address",
        F.when(no_owner, None).otherwise(F.col("owner_id")).alias("owner")))
    new_rows = new.select("id", "name", F.col("canonical").alias("email"), "address",
                          F.col("owner").cast("bigint").alias("owner_id"), "created_at",
                          "updated_at")
    return MergeResult(t.stores.unionByName(new_rows), new.select("seq", "id"),
                       judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


# --- profile edits ---------------------------------------------------------------------------


def _given(col: str) -> Column:
    return F.col(col).isNotNull() & (F.length(F.col(col)) > 0)


def update_profiles(t: Tables, changes: DataFrame) -> MergeResult:
    """Apply ``patch`` (null or empty fields are kept) and ``replace`` (both required) edits.
    Checks never depend on earlier edits, so each field ends as its last accepted value and
    updated_at as the last accepted request's ts."""
    reqs = distinct_requests(changes)
    reqs = reqs.join(_known_since(t.users, "user_id", "user_since"), "user_id", "left")
    name_bad = _given("name") & ((F.length("name") < 20) | (F.length("name") > 60))
    addr_bad = _given("address") & (F.length("address") > 400)
    mode = F.col("mode")
    reason = (
        F.when(_unknown("user_since"), "unknown_user")
        .when(mode == "patch",
              F.when(~_given("name") & ~_given("address"), "nothing_to_update")
              .when(name_bad, "name_length").when(addr_bad, "address_length"))
        .when(mode == "replace",
              F.when(~_given("name") | ~_given("address"), "missing_field")
              .when(name_bad, "name_length").when(addr_bad, "address_length"))
        .otherwise("unknown_mode")
    )
    judged = reqs.withColumn("reason", reason)
    ok = judged.filter(F.col("reason").isNull())
    order = _order()
    latest = ok.groupBy("user_id").agg(
        F.max_by(F.when(_given("name"), F.col("name")), F.when(_given("name"), order)).alias("new_name"),
        F.max_by(F.when(_given("address"), F.col("address")),
                 F.when(_given("address"), order)).alias("new_address"),
        F.max(order).alias("last"),
    )
    u = t.users
    table = u.join(latest, u["id"] == latest["user_id"], "left").select(
        "id",
        F.coalesce("new_name", u["name"]).alias("name"),
        "email",
        F.coalesce("new_address", u["address"]).alias("address"),
        "role", "created_at",
        F.coalesce(F.col("last.ts"), u["updated_at"]).alias("updated_at"),
    )
    return MergeResult(table, ok.select("seq", "user_id"),
                       judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


# --- rating feed -----------------------------------------------------------------------------

ACTIONS = ("submit", "edit", "delete", "delete_by_store")


@dataclass(frozen=True)
class RatingMerge:
    """Everything the rating merge derives: the new table, refusals, inserts and touched stores."""

    table: DataFrame
    rejected: DataFrame
    inserts: DataFrame
    touched: DataFrame
    applied: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop the cached intermediate frames once every needed output has been written."""
        for df in self.cached:
            df.unpersist()


def _classify(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame, int, DataFrame]:
    """Static checks, and each request's pair. Returns (events, static rejects, H, the cached
    classified requests)."""
    h = _max_id(t.ratings)
    # Repeated deliveries are identical rows, so they classify alike and target the same pair;
    # they are dropped inside the pair window (adjacent in (ts, seq) order) rather than by a
    # separate shuffle of the whole feed on seq. Only the refused subset is deduplicated here.
    reqs = changes.select("seq", "ts", "action", "rating_id", "user_id", "store_id", "comment",
                          parse_star("rating").alias("value"))
    users = _known_since(t.users, "user_id", "user_since")
    stores = _known_since(t.stores, "store_id", "store_since")
    rows = t.ratings.select(F.col("id").alias("rating_id"), F.col("user_id").alias("row_user"),
                            F.col("store_id").alias("row_store"))
    action = F.col("action")
    by_id = F.coalesce(action.isin("edit", "delete"), F.lit(False))
    # Only requests that name a rating look for it; the null ids of the rest would meet in one task.
    # The same holds for stores.
    named = reqs.filter(by_id).join(rows, "rating_id", "left").withColumn(
        "store_since", F.lit(None).cast("timestamp_ntz"))
    stored = reqs.filter(~by_id).join(stores, "store_id", "left")
    reqs = named.unionByName(stored, allowMissingColumns=True).join(users, "user_id", "left")
    static = (
        F.when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), "unknown_action")
        .when(_unknown("user_since"), "unknown_user")
        .when(action.isin("submit", "edit") & F.col("value").isNull(), "invalid_rating")
        .when((action == "submit") & _unknown("store_since"), "unknown_store")
        .when((action == "delete_by_store") & F.col("store_id").isNull(), "not_found")
        .when(by_id & F.col("rating_id").isNull(), "not_found")
        .when(by_id & F.col("row_user").isNotNull() & (F.col("row_user") != F.col("user_id")),
              "not_found")
    )
    # kept for its two reads (events and static refusals); deterministic, so a lost partition
    # is recomputed to the same rows. Released by RatingMerge.release().
    reqs = reqs.withColumn("static_reason", static).persist()
    kind = (F.when(action == "submit", "S").when(action == "delete_by_store", "D")
            .when(action == "edit", "E").otherwise("X"))
    events = reqs.filter(F.col("static_reason").isNull()).select(
        "seq", "ts", "user_id",
        F.when(by_id, F.col("row_store")).otherwise(F.col("store_id")).alias("store_id"),
        kind.alias("kind"), "rating_id",
        # an edit or delete naming an id that is not in the snapshot may name a new row
        (by_id & F.col("row_user").isNull()).alias("new_ref"),
        "value",
        F.when(F.length("comment") > 0, F.col("comment")).alias("comment"),
    )
    rejects = reqs.filter(F.col("static_reason").isNotNull()).select(
        "seq", F.col("static_reason").alias("reason")).dropDuplicates(["seq"])
    return events, rejects, h, reqs


def _resolve_pairs(t: Tables, events: DataFrame, h: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Closed-form run of each pair's state machine.

    Per pair (ordered by ts, seq): a submit always applies (an insert when the pair has no
    row); delete_by_store applies when a row exists; an edit/delete by id applies when the row
    with that id is the pair's current row. The snapshot row dies at the pair's first delete
    (by store, or by its id), so a by-id request on it applies exactly before that point; after
    it, presence is decided by the last submit or delete. Requests naming ids of rows inserted
    in this run are attached to their pair by ``merge_rating_changes``, which knows that they apply.
    Returns the judged requests, the inserted rows, and the cached frame behind both.
    """
    snap = t.ratings.select("user_id", "store_id", F.col("id").alias("orig_id"),
                            F.col("rating").alias("orig_rating"))
    ev = events.join(snap, ["user_id", "store_id"], "left")
    exists0 = F.col("orig_id").isNotNull()
    ordered = Window.partitionBy("user_id", "store_id").orderBy("ts", "seq")
    # copies of one request share (pair, ts, seq), so they sit next to each other: keep the first
    previous = F.lag("seq").over(ordered)
    ev = ev.withColumn("_prev_seq", previous).filter(
        F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))).drop("_prev_seq")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = ordered.rowsBetween(Window.unboundedPreceding, -1)
    order = _order()
    # the snapshot row's end: the first delete of any kind aimed at it
    aimed_at_snapshot = exists0 & ((F.col("kind") == "D")
                                   | ((F.col("kind") == "X") & ~F.col("new_ref")))
    ev = ev.withColumn("kill", F.min(F.when(aimed_at_snapshot, order)).over(whole))
    is_kill = F.coalesce(order == F.col("kill"), F.lit(False))
    setter = (F.when(F.col("kind") == "S", F.lit("S"))
              .when(F.col("kind") == "D", F.lit("D"))
              .when((F.col("kind") == "X") & ~F.col("new_ref") & is_kill, F.lit("D"))
              .when((F.col("kind") == "X") & F.col("new_ref"), F.lit("D")))
    ev = ev.withColumn("setter", setter).withColumn(
        "prev_setter", F.last("setter", ignorenulls=True).over(running))
    present = F.when(F.col("prev_setter").isNull(), exists0).otherwise(F.col("prev_setter") == "S")
    ev = ev.withColumn("present_before", present)
    before_kill = F.col("kill").isNull() | (order < F.col("kill"))
    accepted = (
        F.when(F.col("kind") == "S", True)
        .when(F.col("kind") == "D", F.col("present_before"))
        .when(~F.col("new_ref"), exists0 & F.when(F.col("kind") == "X", is_kill)
              .otherwise(before_kill))
        .otherwise(True)
    )
    # kept for its several reads (table, refusals, inserts, touched stores); released by
    # RatingMerge.release()
    ev = ev.withColumn("accepted", accepted).withColumn(
        "is_insert", (F.col("kind") == "S") & ~F.col("present_before")).persist()
    kept = ev
    inserts = number_rows(
        ev.filter("is_insert").select("seq", "ts", "user_id", "store_id"),
        [F.col("ts").asc(), F.col("seq").asc()], "id", start=h + 1,
    )
    return ev, inserts, kept


def _fold(t: Tables, ev: DataFrame, inserts: DataFrame) -> DataFrame:
    """The final row of every pair that had accepted requests (absent when deleted)."""
    ok = ev.filter("accepted")
    order = _order()
    valued = F.col("kind").isin("S", "E")
    last = ok.groupBy("user_id", "store_id").agg(
        F.max_by(F.col("setter"), F.when(F.col("setter").isNotNull(), order)).alias("last_setter"),
        F.max_by(F.struct("value", "comment", "ts"), F.when(valued, order)).alias("val"),
    )
    # A pair's last insert made its row; looked up by pair, like the row before, it costs no shuffle.
    new_ids = inserts.groupBy("user_id", "store_id").agg(
        F.max(F.struct("ts", "seq", "id")).alias("new")).select(
            "user_id", "store_id", F.col("new.id").alias("new_id"), F.col("new.ts").alias("inserted_at"))
    snap = t.ratings.select("user_id", "store_id", F.col("id").alias("orig_id"),
                            F.col("rating").alias("orig_rating"),
                            F.col("comment").alias("orig_comment"),
                            F.col("created_at").alias("orig_created"),
                            F.col("updated_at").alias("orig_updated"))
    j = last.join(new_ids, ["user_id", "store_id"], "left").join(snap, ["user_id", "store_id"], "left")
    present = F.when(F.col("last_setter").isNull(), F.col("orig_id").isNotNull()).otherwise(
        F.col("last_setter") == "S")
    has_val = F.col("val").isNotNull()
    return j.filter(present).select(
        F.coalesce(F.col("new_id"), F.col("orig_id")).alias("id"),
        "user_id", "store_id",
        F.when(has_val, F.col("val.value")).otherwise(F.col("orig_rating")).cast("int").alias("rating"),
        F.when(has_val, F.col("val.comment")).otherwise(F.col("orig_comment")).alias("comment"),
        F.coalesce(F.col("inserted_at"), F.col("orig_created")).alias("created_at"),
        F.when(has_val, F.col("val.ts")).otherwise(F.col("orig_updated")).alias("updated_at"),
    )


def merge_rating_changes(t: Tables, changes: DataFrame, id_base: int | None = None,
                         last_id: int | None = None, others: DataFrame | None = None) -> RatingMerge:
    """Merge the rating feed into ``ratings``: submits upsert by (user, store) keeping id and
    created_at, edits and deletes act by id on the caller's own current row, delete_by_store
    removes the caller's row of a store. New rows get ids H+1, H+2, ... in (ts, seq) order.

    Edits and deletes may name ids of rows inserted in the same run (see ``new_rows``).

    When only some pairs are merged, ``last_id`` is H of the whole table, ``others`` are the inserts
    (``ts``, ``seq``) of all other pairs, and new rows are stored with ids after ``id_base``.
    """
    events, static_rejects, h, classified = _classify(t, changes)
    cached = [classified]
    last_id = h if last_id is None else last_id
    first = last_id if id_base is None else id_base
    base = events.filter(~F.col("new_ref"))
    refs = events.filter(F.col("new_ref")).drop("store_id").dropDuplicates(["seq"])
    ev, inserts, kept = _resolve_pairs(t, base, first)
    targets = find_targets(ev, refs, last_id, others)
    if targets is not None:
        kept.unpersist()
        ev, inserts, kept = _resolve_pairs(t, base.unionByName(refs.join(targets, "seq")), first)
    cached.append(kept)
    accepted_ev = ev.filter("accepted")
    rejected = static_rejects.unionByName(
        ev.filter(~F.col("accepted")).select("seq", F.lit("not_found").alias("reason"))
    ).unionByName(
        refs.join(ev.select("seq"), "seq", "left_anti").select("seq", F.lit("not_found").alias("reason"))
    )
    changed_pairs = accepted_ev.select("user_id", "store_id").distinct()
    untouched = t.ratings.join(changed_pairs, ["user_id", "store_id"], "left_anti")
    table = untouched.unionByName(_fold(t, ev, inserts))
    touched = accepted_ev.select("store_id").distinct()
    applied = _effects(ev)
    new_rows = inserts.select("seq", "user_id", "store_id", "id", F.col("ts").alias("created_at"),
                              F.col("ts").alias("updated_at"))
    return RatingMerge(table, rejected, new_rows, touched, applied, cached=tuple(cached))


def _effects(ev: DataFrame) -> DataFrame:
    """Accepted requests with what each did to its store: ``added`` ratings and ``stars``, the change of
    their sum. An edit or a re-rating takes back the pair's former value, a delete the last one."""
    earlier = Window.partitionBy("user_id", "store_id").orderBy("ts", "seq").rowsBetween(
        Window.unboundedPreceding, -1)
    valued = F.col("kind").isin("S", "E")
    former = F.when(~F.col("is_insert"), F.coalesce(F.last(
        F.when(F.col("accepted") & valued, F.col("value")), ignorenulls=True).over(earlier),
        F.col("orig_rating")))
    return ev.withColumn("former", former).filter("accepted").select(
        "seq", "ts", "user_id", "store_id", "kind",
        F.when(F.col("is_insert"), 1).when(valued, 0).otherwise(-1).alias("added"),
        (F.when(valued, F.col("value")).otherwise(0) - F.coalesce("former", F.lit(0))).alias("stars"))


def store_totals(ratings: DataFrame) -> DataFrame:
    """Each store's number of ratings (``added``) and sum of ``stars``."""
    return ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("added"), F.sum("rating").alias("stars"))


def refreshed_totals(totals: DataFrame, applied: DataFrame) -> DataFrame:
    """Every store's fresh mean (0 without ratings) and count from its former ``totals`` and the
    accepted requests alone, with the number of those ``changes``."""
    both = totals.withColumn("changes", F.lit(0)).unionByName(
        applied.select("store_id", "added", "stars", F.lit(1).alias("changes")))
    return both.groupBy("store_id").agg(*[F.sum(c).alias(c) for c in ("added", "stars", "changes")]).select(
        "store_id", mean_or("stars", "added", 0.0).alias("average_rating"),
        F.col("added").cast("bigint").alias("total_ratings"), "changes")


def touched_store_stats(totals: DataFrame, applied: DataFrame) -> DataFrame:
    """Fresh mean and count of every store that an accepted request changed."""
    return refreshed_totals(totals, applied).filter("changes > 0").drop("changes")


def standing_by_day(totals: DataFrame, applied: DataFrame) -> DataFrame:
    """Each store's mean and count as they stood after each day with an accepted request. Days hold
    sums of signed changes, so later requests never alter the rows of earlier days."""
    daily = applied.groupBy("store_id", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("changes"), F.sum("added").alias("added"), F.sum("stars").alias("stars"))
    so_far = Window.partitionBy("store_id").orderBy("date")
    former = totals.select("store_id", F.col("added").alias("had"), F.col("stars").alias("had_stars"))
    standing = daily.join(former, "store_id", "left").withColumns({
        "n": F.coalesce("had", F.lit(0)) + F.sum("added").over(so_far),
        "total": F.coalesce("had_stars", F.lit(0)) + F.sum("stars").over(so_far)})
    return standing.select("store_id", "date", "changes", F.col("n").cast("bigint").alias("total_ratings"),
                           mean_or("total", "n", 0.0).alias("average_rating"))


def cascade_delete(t: Tables, user_ids: DataFrame, store_ids: DataFrame,
                   on_owner: str = "restrict") -> tuple[Tables, DataFrame]:
    """Delete users and stores with the schema's cascade rules.

    Deleting a user or store deletes every rating with that user_id or store_id. A user who owns
    a store that survives is refused and kept (``restrict``) or takes their stores along
    (``cascade``). Returns the new tables and one row per affected row:
    ``(table_name, id, outcome)``.
    """
    if on_owner not in ("restrict", "cascade"):
        raise ValueError("on_owner must be 'restrict' or 'cascade'")
    del_users = user_ids.select(F.col("id").alias("uid")).distinct()
    del_stores = store_ids.select(F.col("id").alias("sid")).distinct()
    if on_owner == "cascade":
        owned = t.stores.join(del_users, t.stores["owner_id"] == del_users["uid"], "left_semi")
        del_stores = del_stores.unionByName(owned.select(F.col("id").alias("sid"))).distinct()
        refused = t.users.limit(0).select(F.col("id").alias("uid"))
    else:
        surviving_owned = t.stores.join(del_stores, t.stores["id"] == del_stores["sid"], "left_anti")
        refused = del_users.join(surviving_owned, del_users["uid"] == surviving_owned["owner_id"],
                                 "left_semi")
    gone_users = del_users.join(refused, "uid", "left_anti")
    users_hit = t.users.join(del_users, t.users["id"] == del_users["uid"], "left_semi")
    refused_rows = users_hit.join(refused, users_hit["id"] == refused["uid"], "left_semi")
    deleted_users = users_hit.join(refused, users_hit["id"] == refused["uid"], "left_anti")
    stores_hit = t.stores.join(del_stores, t.stores["id"] == del_stores["sid"], "left_semi")
    r = t.ratings
    ratings_hit = (
        r.join(gone_users.withColumn("_u", F.lit(True)), r["user_id"] == gone_users["uid"], "left")
        .join(del_stores.withColumn("_s", F.lit(True)), r["store_id"] == del_stores["sid"], "left")
        .filter(F.col("_u").isNotNull() | F.col("_s").isNotNull())
        .select(*r.columns)
    )
    report = (
        deleted_users.select(F.lit("users").alias("table_name"), "id", F.lit("deleted").alias("outcome"))
        .unionByName(refused_rows.select(F.lit("users").alias("table_name"), "id",
                                         F.lit("refused").alias("outcome")))
        .unionByName(stores_hit.select(F.lit("stores").alias("table_name"), "id",
                                       F.lit("deleted").alias("outcome")))
        .unionByName(ratings_hit.select(F.lit("ratings").alias("table_name"), "id",
                                        F.lit("deleted").alias("outcome")))
    ).distinct()
    new = Tables(
        users=t.users.join(deleted_users.select(F.col("id").alias("_d")),
                           t.users["id"] == F.col("_d"), "left_anti"),
        stores=t.stores.join(del_stores, t.stores["id"] == del_stores["sid"], "left_anti"),
        ratings=r.join(ratings_hit.select(F.col("id").alias("_r")), r["id"] == F.col("_r"), "left_anti"),
    )
    return new, report



def insert_ignore(df: DataFrame, requests: DataFrame, keys: list[str]) -> MergeResult:
    """Idempotent load: add the first request (by ts, seq) of every key value that ``df`` does
    not hold yet; requests for existing keys are skipped. ``keys=["role"]`` gives "add an
    administrator only if there is none". ``requests`` carries ``df``'s columns plus ts and seq.
    """
    reqs = distinct_requests(requests)
    existing = df.select(*keys).distinct()
    fresh = reqs.join(existing, keys, "left_anti")
    firsts = fresh.groupBy(*keys).agg(F.min(_order()).alias("_first"))
    winners = fresh.join(firsts, keys).filter(_order() == F.col("_first"))
    table = df.unionByName(winners.select(*df.columns))
    skipped = reqs.join(winners.select("seq"), "seq", "left_anti").select(
        "seq", F.lit("exists").alias("reason"))
    return MergeResult(table, winners.select("seq"), skipped)


def resolve_natural_keys(t: Tables, df: DataFrame, columns: dict[str, tuple[str, str]]
                         ) -> DataFrame:
    """Turn email columns into ids: ``columns`` maps an email column of ``df`` to
    ``(table, id_column)``, e.g. ``{"owner_email": ("users", "owner_id")}``. The match is on the
    exact stored email; no match (or several rows with that email: the lowest id) gives null."""
    out = df
    for email_col, (table, id_col) in columns.items():
        lookup = getattr(t, table).filter(F.col("email").isNotNull()).groupBy(
            F.col("email").alias(email_col)).agg(F.min("id").alias(id_col))
        out = out.join(lookup, email_col, "left")
    return out
