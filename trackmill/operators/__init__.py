"""Generic DataFrame operators that are independent of the ticket domain and stay parallel under key skew."""
