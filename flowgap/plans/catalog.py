"""Catalog jobs: capture listing, experiment labels, interface listings and context per capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgap.sources import catalog as cat
from flowgap.sources import interfaces as itf
from flowgap.sources import tables


def capture_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture files with experiment directory, file name and kind."""
    return cat.capture_catalog(tables.capture_files(spark, data_dir))


def experiment_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture: layout, experiment label, link speed, flow count, cross-flow and main-flow rates."""
    return cat.experiment_params(tables.capture_files(spark, data_dir))


def capture_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture: stem, archive name and per-link summary file name."""
    return cat.capture_labels(tables.capture_files(spark, data_dir))


def experiment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment directories with their capture counts and whether a listing exists."""
    return cat.experiment_catalog(tables.capture_files(spark, data_dir), tables.interface_listings(spark, data_dir))


def read_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per interface block of each experiment's listing, attributes as a map."""
    return itf.read_interfaces(tables.interface_listings(spark, data_dir))


def local_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment directory, the inet of the first interface that is not the loopback."""
    return itf.local_address(tables.interface_listings(spark, data_dir))


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture: its experiment parameters and local address."""
    return cat.attach_context(
        tables.capture_files(spark, data_dir), itf.local_address(tables.interface_listings(spark, data_dir))
    )


def pending_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed captures that have no decoded packet rows yet."""
    return cat.pending_captures(tables.capture_files(spark, data_dir), tables.packets(spark, data_dir, ["capture_id"]))
