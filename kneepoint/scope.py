"""Filters that restrict a job to a subset of the report trees."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from kneepoint.functions.sql import literal


@dataclass(frozen=True)
class Scope:
    """A ratio or scenario ``folder`` filter for all campaigns, plus optional per-campaign folders.

    An empty folder matches the whole tree. A non-empty ``by_campaign`` excludes unlisted campaigns.
    Predicates reference ``campaign_id`` and a folder path relative to the campaign root.
    """

    folder: str = ""
    by_campaign: Mapping[int, str] = field(default_factory=dict)

    @property
    def is_everything(self) -> bool:
        """Whether the scope is unrestricted."""
        return not (self.folder.strip("/") or self.by_campaign)

    def covers(self, folder: str) -> str:
        """Return a SQL predicate matching the scope's folder and its descendants."""
        return self._holds(folder, "startswith({folder}, {scope})".format)

    def touches(self, folder: str) -> str:
        """Return a SQL predicate matching covered folders and the ancestors they roll up into."""
        format_predicate = (
            "(startswith({folder}, {scope}) OR startswith({scope}, {folder}))".format
        )
        return self._holds(folder, format_predicate)

    def _holds(self, folder: str, format_predicate: Callable[..., str]) -> str:
        if self.is_everything:
            return "true"

        def build_predicate(scope: str) -> str:
            prefix = f"{scope.strip('/')}/".lstrip("/")
            return format_predicate(
                folder=f"trim(LEADING '/' FROM {folder} || '/')", scope=literal(prefix)
            )

        campaign_predicates = [
            f"campaign_id = {campaign_id} AND {build_predicate(scope)}"
            for campaign_id, scope in self.by_campaign.items()
        ]
        return f"({build_predicate(self.folder)} AND ({' OR '.join(campaign_predicates) or 'true'}))"
