from drivetrace.cli import main

main()
