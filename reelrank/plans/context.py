"""Shared inputs of the jobs: typed interactions, dictionary, prepared split.

Several jobs start from the same derived tables.  Within one Spark
application they are built once per state of a data folder and written: the typed
interactions (the loader's output that every later step reads), the item
dictionary and the prepared splits.  Later jobs read compact, columnar
tables instead of re-parsing landing text, and reusing written
tables is safe after executor loss.  Where the session names a lasting work
folder, later applications take up the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import current, landing
from reelrank.operators.encoding import fit_item_index, typed_interactions, usable_interactions
from reelrank.operators.factors import FactorModel
from reelrank.operators.splitting import train_rows
from reelrank.operators.tables import build_once, merge_into
from reelrank.plans.prepare import Prepared, prepare_training_data
from reelrank.plans.presets import Preset, read_preset
from reelrank.plans.runs import fit_factors
from reelrank.sources.tables import read_rating_lines, read_table, table_path
from reelrank.storage import fingerprint, is_lasting, join_path, new_run_folder, work_folder


@dataclass
class RatingInputs:
    """Typed interactions (all rows), usable rows and dictionary."""

    interactions: DataFrame
    usable: DataFrame
    dictionary: DataFrame


_DICTIONARIES: dict[tuple, DataFrame] = {}
_INPUTS: dict[tuple, RatingInputs] = {}
_PREPARED: dict[tuple, Prepared] = {}
_MODELS: dict[tuple, FactorModel] = {}


def _input_key(spark: SparkSession, data_dir: str) -> tuple:
    """What derived tables depend on: the folder and the state of its rating files."""
    return data_dir.rstrip("/"), fingerprint(spark, table_path(data_dir, "rating_rows"))


def _app_key(spark: SparkSession, data_dir: str) -> tuple:
    """The same within one application."""
    return spark.sparkContext.applicationId, *_input_key(spark, data_dir)


def preset_folder(spark: SparkSession, data_dir: str, label: str, settings: Preset) -> str:
    """Where a preset's tables go; an unseeded preset draws anew each time and so starts afresh."""
    if settings.seed is None:
        return new_run_folder(spark, f"{label}-{settings.name}")
    return work_folder(spark, f"{label}-{settings.name}", _input_key(spark, data_dir), settings)


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item dictionary of ``data_dir``'s lines, without typing the lines."""
    key = _app_key(spark, data_dir)
    if key not in _DICTIONARIES:
        folder = work_folder(spark, "item-dictionary", _input_key(spark, data_dir))
        _DICTIONARIES[key] = build_once(
            spark,
            join_path(folder, "dictionary"),
            lambda: fit_item_index(read_rating_lines(spark, data_dir, ["title"])),
        )
    return _DICTIONARIES[key]


def rating_inputs(spark: SparkSession, data_dir: str) -> RatingInputs:
    """Typed interactions and the item dictionary of ``data_dir``'s lines."""
    key = _app_key(spark, data_dir)
    if key not in _INPUTS:
        dictionary = item_dictionary(spark, data_dir)
        folder = work_folder(spark, "typed-interactions", _input_key(spark, data_dir))
        interactions = build_once(
            spark,
            join_path(folder, "interactions"),
            lambda: typed_interactions(read_rating_lines(spark, data_dir), dictionary),
        )
        _INPUTS[key] = RatingInputs(interactions, usable_interactions(interactions), dictionary)
    return _INPUTS[key]


def clean_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of ``data_dir`` that pass validation, typed, each once."""
    lines = landing.drop_redelivered_rows(read_rating_lines(spark, data_dir))
    return landing.clean_lines(landing.validate_lines(lines))


def rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that sets or removes a rating: clean lines and app edits of catalogue films."""
    changes = current.change_events(read_table(spark, data_dir, "rating_changes"), read_table(spark, data_dir, "movies"))
    return current.line_events(clean_rating_lines(spark, data_dir)).unionByName(changes)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and title, after merging files and app edits into the stored table.

    The table keeps the winning event of every pair, deletes included.  It
    lies in the session's lasting work folder if there is one, so a later
    run changes only what new events touch.
    """
    events = rating_events(spark, data_dir)
    path = join_path(work_folder(spark, "current-ratings", data_dir.rstrip("/")), "state")
    state = merge_into(path, events, lambda stored, new: current.merge_events(stored.unionByName(new)))
    return current.current_view(state)


def kcore_state(spark: SparkSession, data_dir: str, k: int) -> str | None:
    """Where the rounds of the usable rows' k-core are kept for a rerun, if the session has a lasting folder."""
    return work_folder(spark, "kcore", _input_key(spark, data_dir), k) if is_lasting(spark) else None


def preset(spark: SparkSession, data_dir: str, name: str) -> Preset:
    """Settings of a named preset from ``data_dir``'s ``run_presets``."""
    return read_preset(read_table(spark, data_dir, "run_presets"), name)


def prepared_split(spark: SparkSession, data_dir: str, settings: Preset) -> Prepared:
    """The prepared split of a preset (seeded presets are built once per app)."""
    key = (*_app_key(spark, data_dir), settings)
    if settings.seed is not None and key in _PREPARED:
        return _PREPARED[key]
    inputs = rating_inputs(spark, data_dir)
    folder = preset_folder(spark, data_dir, "prepared", settings)
    result = prepare_training_data(
        inputs.usable,
        join_path(folder, "split"),
        sampler=settings.sampler,
        sample_fraction=settings.sample_fraction,
        kcore_k=settings.kcore_k,
        splitter=settings.splitter,
        split_fraction=settings.split_fraction,
        seed=settings.seed,
        state_dir=join_path(folder, "kcore_state") if is_lasting(spark) else None,
    )
    if settings.seed is not None:
        _PREPARED[key] = result
    return result


def trained_model(spark: SparkSession, data_dir: str, settings: Preset) -> FactorModel:
    """Factors trained on the 'train' rows of a preset's prepared split.

    The factor tables are written next to the split; seeded presets are
    trained once per application and shared by evaluation and serving.
    """
    key = (*_app_key(spark, data_dir), settings, "split")
    if settings.seed is not None and key in _MODELS:
        return _MODELS[key]
    prepared = prepared_split(spark, data_dir, settings)
    folder = prepared.path.rstrip("/").rsplit("/", 1)[0]
    model = fit_factors(train_rows(prepared.table), settings, folder)
    if settings.seed is not None:
        _MODELS[key] = model
    return model


def usable_model(spark: SparkSession, data_dir: str, settings: Preset) -> FactorModel:
    """Factors trained on all usable interactions with a preset's settings."""
    key = (*_app_key(spark, data_dir), settings, "usable")
    if settings.seed is not None and key in _MODELS:
        return _MODELS[key]
    model = fit_factors(rating_inputs(spark, data_dir).usable, settings, preset_folder(spark, data_dir, "usable-model", settings))
    if settings.seed is not None:
        _MODELS[key] = model
    return model
