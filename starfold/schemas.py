"""Declared schemas of the service's three tables and of the request feeds.

Every read uses one of these, so a file with drifting types fails loudly instead of being inferred.
Timestamps are zone-less (``TIMESTAMP_NTZ``); ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

USERS_DDL = (
    "id BIGINT, name STRING, email STRING, address STRING, role STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
STORES_DDL = (
    "id BIGINT, name STRING, email STRING, address STRING, owner_id BIGINT, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
RATINGS_DDL = (
    "id BIGINT, user_id BIGINT, store_id BIGINT, rating INT, comment STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
RATING_CHANGES_DDL = (
    "seq BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, action STRING, rating_id BIGINT, "
    "user_id BIGINT, store_id BIGINT, rating STRING, comment STRING"
)
SIGNUPS_DDL = (
    "seq BIGINT, ts TIMESTAMP_NTZ, name STRING, email STRING, password STRING, address STRING, "
    "role STRING, via STRING"
)
STORE_REQUESTS_DDL = (
    "seq BIGINT, ts TIMESTAMP_NTZ, name STRING, email STRING, address STRING, owner_id BIGINT"
)
PROFILE_CHANGES_DDL = (
    "seq BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, name STRING, address STRING, mode STRING"
)
REQUEST_LOG_DDL = (
    "request_id BIGINT, ts TIMESTAMP_NTZ, client STRING, method STRING, path STRING, "
    "user_agent STRING, user_id BIGINT"
)

SCHEMAS: dict[str, str] = {
    "users": USERS_DDL,
    "stores": STORES_DDL,
    "ratings": RATINGS_DDL,
    "rating_changes": RATING_CHANGES_DDL,
    "signups": SIGNUPS_DDL,
    "store_requests": STORE_REQUESTS_DDL,
    "profile_changes": PROFILE_CHANGES_DDL,
    "request_log": REQUEST_LOG_DDL,
}

# The three roles a user may hold.
ROLES = ("system_admin", "normal_user", "store_owner")


def struct_type(name: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])
