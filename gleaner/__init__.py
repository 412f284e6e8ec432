"""gleaner: surplus-food donation analytics on Spark.

Providers (donors) list food, receivers (recipients) claim it. The package loads the
four tables from upload files, checks their types, keys and references at scale, and
answers a catalog of supply, demand and claim-outcome questions as lazy DataFrames.

Common entry points::

    from gleaner import load_tables, run_analysis, ANALYSES
    from gleaner.plans.loading import load_declared_dataset, upload_paths
    from gleaner.sources.store import TableStore
"""

from .plans.catalog import ANALYSES, run_analysis
from .tables import Tables, as_tables, load_tables

__all__ = ["ANALYSES", "Tables", "as_tables", "load_tables", "run_analysis"]
