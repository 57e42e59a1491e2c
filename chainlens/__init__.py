"""chainlens: supply-chain and marketplace analytics as Spark DataFrame jobs.

Domains:

* ``operators.vendors``    - delivery lead times, safety stock, reorder points,
  stock-out exposure and vendor risk tiers.
* ``operators.order_risk`` - order risk flags, exposure allocated to items,
  seller and category risk summaries.
* ``operators.pricing``    - competitor price position and price summaries.
* ``operators.demand``     - monthly demand, unmet demand and moving averages.
* ``operators.warehouse``  - bins, stock balances, pick lists, replenishment,
  ABC classes and movement ledgers.

``plans`` chains operators into jobs that read source tables and write
stage tables; ``streaming`` keeps the same results current from streams.
"""

__version__ = "0.1.0"
