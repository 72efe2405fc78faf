import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

import fixtures

spark = fixtures.spark
odd = fixtures.odd
data_dir = fixtures.data_dir
