"""Cleaning steps, reports, features and models as DataFrame functions.

* ``prepare``    - cleaned orders, per-order totals, zip centroids, the order
  master and item-grain delivery lines
* ``quality``    - shapes, null and duplicate audits, stage checks
* ``orders``     - order activity over every status
* ``delivery``   - item-grain delivery performance
* ``reviews``    - review scores, lags and comments
* ``payments``   - payment types, instalments and revenue
* ``geography``  - zip areas, customers per state, density grid
* ``kpis``       - dashboard KPIs and seller rankings on delivered-order rows
* ``features``   - delivery, timing and prior seller-history features
* ``engineered`` - the wider feature table for the bad-review models
* ``models``     - Spark ML training, evaluation, importances and scoring
"""
