FROM calls WHERE actual_call
