"""portlens: behaviour analytics over entity/item-set tables on Spark.

The library answers three questions about network scanner profiles (one row
per scanning session, with the set of ports it probed, traffic measures, a
Mirai label and a country):

* which sets of ports are probed together by many scanners (frequent itemsets
  and association rules);
* which scanners behave alike (k-means over port indicators and traffic);
* which of those groups are rich in Mirai-labelled scanners, and where they
  come from.

Everything is expressed as DataFrame-in, DataFrame-out functions so Spark's
optimizer plans the work; only vocabulary-sized or k-sized values ever reach
the Spark driver.
"""

__version__ = "0.1.0"
