"""The stages of the registry linking job, built lazily from the source tables.

Each stage is a DataFrame derived from the one before, so a caller that asks
for a late stage gets one Catalyst plan for the whole chain.  Options select
the documented behaviour (defaults) or the intended variants (collectors
only, Unicode-aware stripping, word-level screens).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators import candidates as cand
from namelink.operators import extract as ex
from namelink.operators import matching as m
from namelink.operators import registry as reg
from namelink.operators import screening as scr
from namelink.operators.sinks import save_stage
from namelink.session import fresh_dir
from namelink.sources.tables import Tables


@dataclass(frozen=True)
class LinkOptions:
    role_only: bool = False
    unicode: bool = False
    team_mode: str = "whole"
    institution_mode: str = "whole"
    start: int = 0
    rows: int = 6
    floor: int = m.DEFAULT_FLOOR
    threshold: int = m.DEFAULT_THRESHOLD
    pairs_per_task: int = cand.DEFAULT_PAIRS_PER_TASK


INTENDED = LinkOptions(role_only=True, unicode=True, team_mode="token", institution_mode="token")


class RegistryStages:
    """Lazily built stages of the registry linking job over one set of tables."""

    def __init__(self, tables: Tables, options: LinkOptions = LinkOptions(), work_dir: str | None = None):
        self.tables = tables
        self.options = options
        self._work_dir = work_dir

    @property
    def work_dir(self) -> str:
        """One folder per run for the stage copies, made on first use."""
        if self._work_dir is None:
            self._work_dir = fresh_dir(self.tables.spark, "stages")
        return self._work_dir

    def _saved(self, df: DataFrame, name: str) -> DataFrame:
        return save_stage(df, f"{self.work_dir}/{name}")

    # -- agents -------------------------------------------------------------

    @cached_property
    def extracted(self) -> DataFrame:
        return ex.extract(self.tables.agent, self.tables.collector, role_only=self.options.role_only)

    @cached_property
    def stripped(self) -> DataFrame:
        """Extracted agents with punctuation deleted; the raw first name is kept
        alongside when a word-level team screen needs it."""
        df = self.extracted
        if self.options.team_mode == "token":
            df = df.withColumn("raw_first_name", F.col("first_name"))
        return scr.strip_names(df, unicode=self.options.unicode)

    @cached_property
    def screened(self) -> DataFrame:
        """Every extracted agent with its ``failure_point`` (NULL when kept)."""
        o = self.options
        return scr.screen_cascade(
            self.stripped,
            raw_first="raw_first_name" if o.team_mode == "token" else None,
            team_mode=o.team_mode,
            institution_mode=o.institution_mode,
        )

    @cached_property
    def kept(self) -> DataFrame:
        """Kept agents with their ``searched_name``."""
        return scr.with_search_string(scr.kept(self.screened))

    # -- registry -----------------------------------------------------------

    @cached_property
    def registry(self) -> DataFrame:
        return reg.latest_version(self.tables.registry_record)

    @cached_property
    def record_variants(self) -> DataFrame:
        """Current records with their variants, materialised once.

        The merged registry feeds both the block sizing and the join, and the
        scoring join after them; saving it as a Parquet table in the shared
        ``spark.checkpoint.dir`` computes the merge once and cuts the lineage.
        """
        return self._saved(reg.variants_array(self.registry), "registry_variants")

    # -- candidates ---------------------------------------------------------

    @cached_property
    def agent_keys(self) -> DataFrame:
        """Blocking view of kept agents, materialised once for sizing and join."""
        return self._saved(cand.agent_keys(self.kept), "agent_keys")

    @cached_property
    def record_keys(self) -> DataFrame:
        """Blocking view of the current records, materialised once: its words take long to split."""
        return self._saved(cand.record_keys(self.record_variants), "record_keys")

    @cached_property
    def block_sizes(self) -> DataFrame:
        return cand.block_sizes(self.agent_keys, self.record_keys)

    @cached_property
    def blocked(self) -> DataFrame:
        """Every blocked pair with its rank."""
        return cand.ranked_pairs(self.agent_keys, self.record_keys, self.options.pairs_per_task)

    @cached_property
    def slice(self) -> DataFrame:
        """Ranked candidates in the service window, with the searched name."""
        o = self.options
        window = cand.sliced(self.agent_keys, self.record_keys, o.start, o.rows, o.pairs_per_task)
        return window.join(self.agent_keys.select("agent_id", "searched_name"), "agent_id")

    # -- scores -------------------------------------------------------------

    @cached_property
    def scored(self) -> DataFrame:
        return m.score_variants(m.with_variants(self.slice, self.record_variants))

    @cached_property
    def best(self) -> DataFrame:
        return m.best_variant(self.scored)

    @cached_property
    def match_records(self) -> DataFrame:
        return m.match_rows(m.apply_floor(self.best, self.options.floor))

    @cached_property
    def passed(self) -> DataFrame:
        return m.passed(self.match_records, self.options.threshold)

    @cached_property
    def failed(self) -> DataFrame:
        return m.failed(self.match_records, self.options.threshold)
