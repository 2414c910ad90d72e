"""Row-at-a-time reference models of the change sets, used only to check the Spark merges.

Each model applies requests one by one in (ts, seq) order exactly as the service would.
"""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

ROLES = {"system_admin", "normal_user", "store_owner"}


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def requests(root: str, name: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(rows(root, name), key=lambda r: (r["ts"], r["seq"])):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def star(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if 1 <= value <= 5 else None


def canonical(email):
    if email is None:
        return None
    e = email.lower()
    if "@" not in e:
        return e
    local, domain = e.rsplit("@", 1)
    if domain in ("gmail.com", "googlemail.com"):
        return local.split("+")[0].replace(".", "") + "@gmail.com"
    if domain in ("outlook.com", "hotmail.com", "live.com", "icloud.com", "me.com"):
        return local.split("+")[0] + "@" + domain
    if domain == "yahoo.com" and "-" in local:
        return local.rsplit("-", 1)[0] + "@" + domain
    return e


def valid_email(e):
    if e is None:
        return False
    m = re.fullmatch(r"([^@]{1,64})@((?:[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,})", e)
    if not m:
        return False
    local = m.group(1)
    if local.startswith(".") or local.endswith(".") or ".." in local:
        return False
    return all(ch.isalpha() or ch in "0123456789._%+-'" for ch in local)


def rating_model(root: str):
    users = {u["id"] for u in rows(root, "users")}
    stores = {s["id"] for s in rows(root, "stores")}
    by_id = {r["id"]: dict(r) for r in rows(root, "ratings")}
    by_pair = {(r["user_id"], r["store_id"]): r["id"] for r in by_id.values()}
    next_id = max(by_id) + 1
    rejects, inserts, touched = {}, [], set()
    for q in requests(root, "rating_changes"):
        a, u = q["action"], q["user_id"]
        if a not in ("submit", "edit", "delete", "delete_by_store"):
            rejects[q["seq"]] = "unknown_action"
            continue
        if u not in users:
            rejects[q["seq"]] = "unknown_user"
            continue
        value = star(q["rating"])
        comment = q["comment"] if q["comment"] else None
        if a in ("submit", "edit") and value is None:
            rejects[q["seq"]] = "invalid_rating"
            continue
        if a == "submit":
            if q["store_id"] not in stores:
                rejects[q["seq"]] = "unknown_store"
                continue
            key = (u, q["store_id"])
            if key in by_pair:
                row = by_id[by_pair[key]]
                row.update(rating=value, comment=comment, updated_at=q["ts"])
            else:
                row = dict(id=next_id, user_id=u, store_id=q["store_id"], rating=value,
                           comment=comment, created_at=q["ts"], updated_at=q["ts"])
                inserts.append((q["seq"], u, q["store_id"], next_id, q["ts"], q["ts"]))
                by_id[next_id] = row
                by_pair[key] = next_id
                next_id += 1
            touched.add(q["store_id"])
        elif a in ("edit", "delete"):
            row = by_id.get(q["rating_id"])
            if row is None or row["user_id"] != u:
                rejects[q["seq"]] = "not_found"
                continue
            touched.add(row["store_id"])
            if a == "edit":
                row.update(rating=value, comment=comment, updated_at=q["ts"])
            else:
                del by_id[row["id"]]
                del by_pair[(row["user_id"], row["store_id"])]
        else:
            key = (u, q["store_id"])
            if key not in by_pair:
                rejects[q["seq"]] = "not_found"
                continue
            del by_id[by_pair.pop(key)]
            touched.add(q["store_id"])
    return by_id, rejects, inserts, touched


def signup_model(root: str):
    users = rows(root, "users")
    taken = {canonical(u["email"]) for u in users}
    next_id = max(u["id"] for u in users) + 1
    new, rejects = [], {}
    for q in requests(root, "signups"):
        errors = signup_errors(q)
        c = canonical(q["email"])
        if errors:
            rejects[q["seq"]] = "invalid"
        elif c in taken:
            rejects[q["seq"]] = "email_taken"
        else:
            taken.add(c)
            role = "normal_user" if q["via"] == "self" else (q["role"] or "normal_user")
            if q["via"] != "self" and q["role"] is None:
                role = "normal_user"
            new.append((next_id, q["name"], c, q["address"], role, q["ts"], q["ts"]))
            next_id += 1
    return new, rejects


def signup_errors(q) -> list[str]:
    out = []
    name, pw, addr = q["name"], q["password"], q["address"]
    if name is None or not 20 <= len(name) <= 60:
        out.append("name_length")
    if not valid_email(q["email"]):
        out.append("email_invalid")
    if (pw is None or not 8 <= len(pw) <= 16 or not re.search(r"[A-Z]", pw)
            or not re.search(r"[!@#$%^&*]", pw)):
        out.append("password_invalid")
    if addr is None or len(addr) > 400:
        out.append("address_length")
    if q["via"] == "admin" and q["role"] is not None and q["role"] not in ROLES:
        out.append("role_invalid")
    return out


def store_request_model(root: str):
    users = {u["id"]: u["role"] for u in rows(root, "users")}
    stores = rows(root, "stores")
    taken = {canonical(s["email"]) for s in stores}
    next_id = max(s["id"] for s in stores) + 1
    new, rejects = [], {}
    for q in requests(root, "store_requests"):
        name, addr = q["name"], q["address"]
        invalid = (name is None or len(name) == 0 or len(name) > 255 or not valid_email(q["email"])
                   or addr is None or len(addr) > 400)
        c = canonical(q["email"])
        owner = q["owner_id"]
        if invalid:
            rejects[q["seq"]] = "invalid"
        elif c in taken:
            rejects[q["seq"]] = "email_taken"
        elif owner not in (None, 0) and owner not in users:
            rejects[q["seq"]] = "unknown_owner"
        elif owner not in (None, 0) and users[owner] != "store_owner":
            rejects[q["seq"]] = "owner_not_store_owner"
        else:
            taken.add(c)
            new.append((next_id, name, c, addr, None if owner in (None, 0) else owner,
                        q["ts"], q["ts"]))
            next_id += 1
    return new, rejects


def profile_model(root: str):
    users = {u["id"]: dict(u) for u in rows(root, "users")}
    rejects = {}
    for q in requests(root, "profile_changes"):
        u = users.get(q["user_id"])
        name, addr = q["name"] or None, q["address"] or None
        if u is None:
            rejects[q["seq"]] = "unknown_user"
            continue
        if q["mode"] == "patch":
            if name is None and addr is None:
                rejects[q["seq"]] = "nothing_to_update"
                continue
        elif q["mode"] == "replace":
            if name is None or addr is None:
                rejects[q["seq"]] = "missing_field"
                continue
        else:
            rejects[q["seq"]] = "unknown_mode"
            continue
        if name is not None and not 20 <= len(name) <= 60:
            rejects[q["seq"]] = "name_length"
            continue
        if addr is not None and len(addr) > 400:
            rejects[q["seq"]] = "address_length"
            continue
        if name is not None:
            u["name"] = name
        if addr is not None:
            u["address"] = addr
        u["updated_at"] = q["ts"]
    return users, rejects


FEEDS = ("signups", "store_requests", "profile_changes", "rating_changes")


def joint_model(root: str, feeds=FEEDS):
    """All feeds applied one request at a time by ts, then feed, then seq.

    Returns the three tables by id, the refused (feed, seq, reason), and for every store and day with an
    accepted rating request the number of those requests, of ratings left, and their sum.
    """
    users = {u["id"]: dict(u) for u in rows(root, "users")}
    stores = {s["id"]: dict(s) for s in rows(root, "stores")}
    ratings = {r["id"]: dict(r) for r in rows(root, "ratings")}
    pairs = {(r["user_id"], r["store_id"]): i for i, r in ratings.items()}
    taken = [{canonical(x["email"]) for x in table.values()} for table in (users, stores)]
    last = [max(table, default=0) for table in (users, stores, ratings)]
    refused, days = set(), {}

    def change(q, store):
        left = [r["rating"] for r in ratings.values() if r["store_id"] == store]
        key = (store, q["ts"].date())
        days[key] = (days.get(key, (0,))[0] + 1, len(left), sum(left))

    def signup(q):
        email = canonical(q["email"])
        if signup_errors(q):
            return "invalid"
        if email in taken[0]:
            return "email_taken"
        taken[0].add(email)
        last[0] += 1
        users[last[0]] = dict(id=last[0], name=q["name"], email=email, address=q["address"],
                              role="normal_user" if q["via"] == "self" else q["role"] or "normal_user",
                              created_at=q["ts"], updated_at=q["ts"])

    def new_store(q):
        email, owner = canonical(q["email"]), q["owner_id"] or None
        if (not 0 < len(q["name"] or "") <= 255 or not valid_email(q["email"]) or q["address"] is None
                or len(q["address"]) > 400):
            return "invalid"
        if email in taken[1]:
            return "email_taken"
        if owner is not None and owner not in users:
            return "unknown_owner"
        if owner is not None and users[owner]["role"] != "store_owner":
            return "owner_not_store_owner"
        taken[1].add(email)
        last[1] += 1
        stores[last[1]] = dict(id=last[1], name=q["name"], email=email, address=q["address"], owner_id=owner,
                               created_at=q["ts"], updated_at=q["ts"])

    def profile(q):
        given = {k: q[k] for k in ("name", "address") if q[k]}
        if q["user_id"] not in users:
            return "unknown_user"
        if q["mode"] not in ("patch", "replace"):
            return "unknown_mode"
        if q["mode"] == "patch" and not given:
            return "nothing_to_update"
        if q["mode"] == "replace" and len(given) < 2:
            return "missing_field"
        if not 20 <= len(given.get("name", "x" * 20)) <= 60:
            return "name_length"
        if len(given.get("address", "")) > 400:
            return "address_length"
        users[q["user_id"]].update(given, updated_at=q["ts"])

    def rating(q):
        action, user, value = q["action"], q["user_id"], star(q["rating"])
        if action not in ("submit", "edit", "delete", "delete_by_store"):
            return "unknown_action"
        if user not in users:
            return "unknown_user"
        if action in ("submit", "edit") and value is None:
            return "invalid_rating"
        if action == "submit" and q["store_id"] not in stores:
            return "unknown_store"
        row = ratings.get(q["rating_id"] if action in ("edit", "delete") else pairs.get((user, q["store_id"])))
        if action != "submit" and (row is None or row["user_id"] != user):
            return "not_found"
        if row is None:
            last[2] += 1
            pairs[user, q["store_id"]] = last[2]
            row = ratings[last[2]] = dict(id=last[2], user_id=user, store_id=q["store_id"], created_at=q["ts"])
        if action in ("submit", "edit"):
            row.update(rating=value, comment=q["comment"] or None, updated_at=q["ts"])
        else:
            del ratings[row["id"]], pairs[user, row["store_id"]]
        change(q, row["store_id"])

    apply = dict(zip(FEEDS, (signup, new_store, profile, rating)))
    queue = sorted(((q["ts"], FEEDS.index(feed), q["seq"]), feed, i) for feed in feeds
                   for i, q in enumerate(requests(root, feed)))
    requested = {feed: requests(root, feed) for feed in feeds}
    for (_, _, seq), feed, i in queue:
        if reason := apply[feed](requested[feed][i]):
            refused.add((feed, seq, reason))
    return users, stores, ratings, refused, days
