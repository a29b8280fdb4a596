"""Test suite for the library. Set ``TEST_DATA_DIR`` to the folder containing the sample ledgers."""
