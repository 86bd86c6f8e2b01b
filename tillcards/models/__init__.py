"""Models fitted in Spark. Only parameters of bounded size are collected to the driver."""
