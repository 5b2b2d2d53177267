"""starforge: batch and streaming ETL that turns raw car-sales records into a star schema.

Raw sales land in a bronze folder. The silver step adds a model category and revenue per
unit. The gold step builds four dimensions (model, branch, dealer, date) with stable
surrogate keys and a sales fact, and keeps them current as monthly loads arrive (slowly
changing dimensions of type 1 and type 2). Everything is expressed with the Spark
DataFrame API so that Catalyst plans it and the work scales out with the cluster.
"""

__version__ = "0.1.0"
