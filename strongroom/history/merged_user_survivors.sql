FROM survivors
