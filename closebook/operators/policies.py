"""Row- and column-level access policies, applied as filters and projections.

Policies control what goes into each profile's dataset. They do not protect the source files, so
grant each profile storage access to its own dataset only.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class AccessDenied(PermissionError):
    """Raised when a profile requests a protected column that it has not been granted."""


@dataclass(frozen=True)
class Grant:
    """A profile's SQL row filter and the protected columns it may read."""

    rows: str = "false"
    columns: frozenset[str] = frozenset()


@dataclass(frozen=True)
class AccessPolicy:
    """Grants keyed by profile. A profile without a grant is denied all rows and all protected columns."""

    protected: frozenset[str]
    grants: Mapping[str, Grant]

    def denied(self, profile: str) -> frozenset[str]:
        """Return the protected columns that the profile may not read."""
        return self.protected - self.grants.get(profile, Grant()).columns

    def view(self, df: DataFrame, profile: str) -> DataFrame:
        """Return the rows and columns visible to the profile. Denied columns are dropped rather than nulled."""
        return df.filter(self.grants.get(profile, Grant()).rows).drop(
            *self.denied(profile)
        )

    def select(self, df: DataFrame, profile: str, *columns: str) -> DataFrame:
        """Select columns from the profile's view. Raise ``AccessDenied`` if any is denied (case-insensitive)."""
        requested = {column.lower() for column in columns}
        if denied_columns := sorted(
            column for column in self.denied(profile) if column.lower() in requested
        ):
            raise AccessDenied(f"{profile} may not read {', '.join(denied_columns)}")
        return self.view(df, profile).select(*columns)
