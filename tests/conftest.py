import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import fixtures

spark = fixtures.spark
data_dir = fixtures.data_dir
sf001 = fixtures.sf001
tiny = fixtures.tiny
odd = fixtures.odd
