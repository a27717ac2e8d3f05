"""Column expressions shared by the jobs. All use Spark built-ins and run in the JVM."""
