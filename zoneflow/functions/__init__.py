"""Column expressions. All of them run inside the JVM and behave the same with ANSI mode on or off."""
