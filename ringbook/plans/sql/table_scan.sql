FROM calls
