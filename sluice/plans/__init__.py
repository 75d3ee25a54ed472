"""Jobs and reports over the customer tables.

Each public function here takes a ``SparkSession`` and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write tables do so into a
fresh folder under the session's checkpoint directory and return the table read back.
"""
