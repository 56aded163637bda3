"""inkwell: Spark-native data work for doodle classification.

The library turns raw 28x28 drawing bitmaps, their file listings, training
runs, batch logs, validation scores and scoring requests into the tables a
data team needs: clean drawing tables, exact seeded splits, evaluation
reports, training histories, model packages and served predictions.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; numpy runs only inside Arrow batches on executors where matrix
arithmetic is the job (linear and convolutional scoring, training steps).
"""

__version__ = "0.1.0"
