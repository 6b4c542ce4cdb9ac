"""riskloom: default-risk modelling on customer statement histories, as Spark jobs.

The library turns a panel of monthly card statements into one feature row per
customer, encodes categories, assigns stratified folds, trains cross-validated
tree ensembles, evaluates them with class-weighted rank metrics and scores new
customers.  Every step is a DataFrame (or MLlib) plan, so the work is spread
over the cluster and only small results (dictionaries, bucket boundaries,
totals and trees) ever reach the Spark driver.

Subpackages:

* ``sources``   -- declared schemas, readers and sinks for the tables;
* ``functions`` -- column expressions (NaN handling, rounding, weights);
* ``operators`` -- DataFrame -> DataFrame building blocks;
* ``plans``     -- end-to-end jobs that take table folders and return results;
* ``streaming`` -- Structured Streaming versions of ingest, merge and scoring.
"""

from riskloom.spec import PanelSpec, STATEMENTS

__all__ = ["PanelSpec", "STATEMENTS"]
