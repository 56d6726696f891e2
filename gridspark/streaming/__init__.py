"""Streaming entry points; the jobs live in :mod:`gridspark.plans.streams`."""

from gridspark.plans.streams import (obs_percentiles_incremental, spei_tiles_stream_ingest,
                                     usdm_release_stream_merge, usdm_revision_stream,
                                     usdm_weekly_class_area_stream)

__all__ = ["obs_percentiles_incremental", "spei_tiles_stream_ingest", "usdm_release_stream_merge",
           "usdm_revision_stream", "usdm_weekly_class_area_stream"]
