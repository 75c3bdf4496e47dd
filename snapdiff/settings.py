"""Per-source settings.

A *source* is one feed, named ``<supplier>-<record type>`` in lower case.  Its
settings say which top-level field holds the business key, which index its
published changes go to, which code goes into its tombstones, whether it sends
whole snapshots (absence means deletion) or incremental upserts, and from which
taxonomy sources, in order, its records are enriched.

Settings are control data: one small row per configured source, so they are
read onto the driver once and passed to the operators as plain values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

SNAPSHOT = "snapshot"
INCREMENTAL = "incremental"
TAXA = "taxa"


@dataclass(frozen=True)
class SourceSettings:
    source: str
    data_supplier: str = ""
    record_type: str = ""
    id_field: str = "id"
    target_index: str = "noindex"
    system_code: str = ""
    mode: str = INCREMENTAL
    enrich_from: tuple[str, ...] = field(default_factory=tuple)

    @property
    def is_snapshot(self) -> bool:
        return self.mode == SNAPSHOT

    @property
    def index(self) -> str:
        return self.target_index or "noindex"


@dataclass(frozen=True)
class SourceCatalog:
    """All configured sources, with the lookup (taxonomy) relation between them."""

    sources: dict[str, SourceSettings]

    def __getitem__(self, name: str) -> SourceSettings:
        try:
            return self.sources[name]
        except KeyError:
            raise UnknownSourceError(name) from None

    def __contains__(self, name: str) -> bool:
        return name in self.sources

    def names(self) -> list[str]:
        return sorted(self.sources)

    def lookup_sources(self) -> list[str]:
        """Sources whose taxa enrich other sources, plus every ``taxa`` source."""
        used = {s for st in self.sources.values() for s in st.enrich_from}
        return sorted(
            n for n, st in self.sources.items() if n in used or st.record_type == TAXA
        )

    def record_sources(self) -> list[str]:
        lookups = set(self.lookup_sources())
        return sorted(n for n in self.sources if n not in lookups)

    def is_lookup(self, name: str) -> bool:
        return name in set(self.lookup_sources())

    def dependents(self, lookup: str) -> list[str]:
        """Sources that list ``lookup`` in their ``enrich_from``."""
        return sorted(n for n, st in self.sources.items() if lookup in st.enrich_from)

    def check_enrich_from(self) -> None:
        """An unknown lookup source is an error rather than a silent no-op."""
        for st in self.sources.values():
            for lookup in st.enrich_from:
                if lookup not in self.sources:
                    raise UnknownSourceError(f"{st.source} enriches from unknown source {lookup}")


class UnknownSourceError(KeyError):
    """A job or setting names a source that is not configured."""


def load_catalog(settings: DataFrame) -> SourceCatalog:
    """Read a ``source_settings`` table (one row per source) into a catalog."""
    rows = settings.select(
        "source", "data_supplier", "record_type", "id_field", "target_index",
        "system_code", "mode", "enrich_from",
    ).collect()
    sources = {}
    for r in rows:
        sources[r["source"]] = SourceSettings(
            source=r["source"],
            data_supplier=r["data_supplier"] or "",
            record_type=r["record_type"] or "",
            id_field=r["id_field"] or "id",
            target_index=r["target_index"] or "noindex",
            system_code=r["system_code"] or "",
            mode=r["mode"] or INCREMENTAL,
            enrich_from=tuple(r["enrich_from"] or ()),
        )
    catalog = SourceCatalog(sources)
    catalog.check_enrich_from()
    return catalog
