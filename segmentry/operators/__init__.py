"""Schema-agnostic operators. Each takes DataFrames and returns DataFrames or a small model.

Conventions:

* Null represents a missing value. Missing-value counts, summaries, pruning and imputation also
  treat NaN as missing; for other operators, convert it first with ``columns.nan_to_null``.
* ``by`` lists the grouping columns. Statistics exclude rows with a null grouping key.
* Multi-column statistics are returned in long format, with one row per ``column_name``.
* Operators that need fitting are fitted on the rows selected by ``fit_on`` and applied to all rows.
* Multi-pass operators read their input once per pass. Pass a materialized table, or use
  ``scratch.stage`` or ``scratch.checkpoint`` on an input that is expensive to compute.
* Column names that start with an underscore are reserved for intermediate results. Grouping and
  segmentation columns must not collide with output columns such as ``n`` or ``value``.
"""
